"""Preparation of text corpora for training: language, duplicates, personal
data, secrets, mixing, tokens, archives and vector search.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
