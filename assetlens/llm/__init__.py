"""Operators for preparing text corpora: cleaning, deduplication, packing and sharding."""
