"""Preparation of language-model training data: deduplication, cleaning, scoring and packing."""
