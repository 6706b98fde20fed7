"""Operators for preparing text and embeddings as language-model training data."""
