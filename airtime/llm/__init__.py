"""Preparing text for language-model training: search, deduplication, filtering, tokens and packing."""
