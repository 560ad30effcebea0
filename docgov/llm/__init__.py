"""Operators for preparing language-model training data: cleaning, near-duplicate removal,
benchmark matching, personal data, language, tokens, page text and web archives."""
