"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: quality rules and a quality classifier,
language identification, toxicity, secret and personal-data detection, near-duplicate
search, periodic runs, main-text extraction from web pages, conversation repair, source
mixing, nearest neighbours and sequence packing. ``queries`` runs them over a folder of
tables.
"""
