"""Operators that turn web pages and documents into training data for language models.

Documents have at least an integer `doc_id` and a `text` column. Nothing else in the library
depends on this package.
"""
