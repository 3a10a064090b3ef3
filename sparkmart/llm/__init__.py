"""Operators for preparing language-model training data: search, deduplication,
pseudonyms, tokenisation, filtering and packing of large document sets."""
