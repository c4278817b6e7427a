"""Preparing text for language-model training: scoring, filtering, deduplicating, mixing and packing documents."""
