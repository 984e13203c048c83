"""Whole jobs: ingest, batch reports, publishing and the query entry points."""
