"""Preparing text corpora for language-model training: filters, deduplication, packing, sharding."""
