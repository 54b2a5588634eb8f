"""Preparing text corpora for language-model training.

Each module holds one operation on DataFrames: extracting main text from web
pages, exact vector search, removing repeated passages, web archives, mixing
sources, packing sequences, quality rules, host reputation, toxicity scores,
near-duplicate groups, secrets, spelling variants and conversation repair.  ``jobs`` applies them to a folder of tables.
"""
