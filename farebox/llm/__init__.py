"""Operators for preparing text corpora: duplicates, language, licences, quality, mixing, tokens."""
