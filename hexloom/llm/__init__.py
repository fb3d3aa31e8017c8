"""Operators that turn web pages, documents, embeddings and conversations into training data.

Nothing else in the library imports this package.
"""
