"""Operators that prepare text corpora for language-model training.

Each module holds one operator and a thin query over the tables of a folder.
Nothing outside this package depends on it.
"""
