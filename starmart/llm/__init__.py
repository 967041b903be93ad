"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` columns. Unless documented otherwise,
null text is treated as empty, null or duplicate ids get no special handling, and extra columns
are ignored by scoring operators and passed through by filtering operators.
"""
