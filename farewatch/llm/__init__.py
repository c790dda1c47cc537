"""Preparing large text corpora for language-model training: deduplication, quality, privacy, packing, archives."""
