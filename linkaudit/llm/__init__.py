"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames; ``corpus_jobs`` applies them to
the tables of a data folder.  Nothing outside this package imports it.
"""
