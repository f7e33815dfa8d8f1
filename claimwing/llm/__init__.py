"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a string `text`. Null text is treated as an empty string. Other
columns are ignored or passed through, and are overwritten if an operator adds a column with the same name.

Nothing else in claimwing depends on this package.
"""
