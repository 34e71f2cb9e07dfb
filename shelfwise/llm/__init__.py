"""Preparation of language-model training data: deduplication, filtering, scoring, tokenising and archives."""
