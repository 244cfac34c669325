"""Operators that turn raw text into training data for language models.

Documents are stored in DataFrames with an integer ``doc_id`` column and a ``text`` column. Each
operator selects only the columns it needs, so extra input columns never collide with its own. The
rest of the library does not depend on this package.
"""
