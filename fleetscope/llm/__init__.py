"""Preparing text for language-model training: filtering, deduplication, packing."""
