"""Corpus preparation for language-model training: filters, deduplication, archives and tokens."""
