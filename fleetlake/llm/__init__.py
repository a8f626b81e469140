"""Operators that turn a raw text corpus into training data for language models.

Operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of
name. Null text is treated as empty. Unless documented otherwise, an operator returns one row per
input row, including duplicate rows and rows with a null id.
"""
