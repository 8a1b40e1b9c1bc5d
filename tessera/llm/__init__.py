"""Operators for preparing text and embeddings as training data, and the queries that apply them."""
