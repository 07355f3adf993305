"""Preparation of text corpora for training: deduplication, filtering, sharding, packing and formats."""
