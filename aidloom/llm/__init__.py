"""Operators that turn a corpus into training data for language models.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and process each text without
truncation. The rest work on page URLs (``url``) or embeddings. Nothing else in the library depends on this package.
"""
