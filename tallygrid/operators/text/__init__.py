"""Word statistics for DataFrames with a ``line`` text column.

*Tokens* are the substrings produced by splitting on single spaces and may be empty; the word count
jobs count these. *Words* are the non-empty tokens. Both preserve case and punctuation.
"""
