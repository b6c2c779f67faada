"""Operators that turn a table of documents into training data for language models.

Each takes a DataFrame with the columns `doc_id` (an integer) and `text`. Nothing else in the
library imports this package.
"""
