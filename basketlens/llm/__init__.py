"""Preparation of text corpora for language-model training: quality, language, duplicates, leaks, tokens, shards."""
