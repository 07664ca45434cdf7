"""Corpus preparation for language-model training: language, duplicates, contamination, mixing, sharding."""
