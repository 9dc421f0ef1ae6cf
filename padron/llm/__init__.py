"""Preparing text corpora for language-model training: scoring, near-duplicates, mixing and tokens."""
