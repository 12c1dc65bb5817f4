"""Preparing text corpora for language-model training: filtering, deduplication, scans, counts and packing."""
