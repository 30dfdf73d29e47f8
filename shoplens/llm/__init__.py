"""Operators for preparing language-model training data: text, web archives, deduplication, mixing."""
