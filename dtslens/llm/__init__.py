"""Preparation of language-model training text: counts, filters, deduplication, scoring, encoding."""
