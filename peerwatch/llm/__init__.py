"""Prepare text corpora for language-model training: filter, deduplicate, score, mix and pack.

Operators take and return DataFrames. Documents have `doc_id` (long) and `text` columns. A word is a
maximal sequence of characters other than ASCII whitespace.
"""
