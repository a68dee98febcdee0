"""Operators that prepare web text, pages and embeddings for model training."""
