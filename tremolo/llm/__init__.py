"""Operators for preparing text corpora at scale: filtering, deduplication, mixing, packing."""
