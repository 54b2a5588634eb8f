"""Reusable DataFrame operators: ranking, merging, duplicates, clustering."""
