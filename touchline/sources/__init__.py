"""Readers and writers: message topics, match files, tables and sinks."""
