"""Corpus preparation for language models: filters, near-duplicate search, scoring, tokenising and archives."""
