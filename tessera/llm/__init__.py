"""Preparation of text corpora for language-model training: deduplication, filters, mixing, formatting."""
