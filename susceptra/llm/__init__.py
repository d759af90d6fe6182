"""Corpus preparation: deduplication, filtering, tokenization and archives for text collections."""
