"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, it returns one row per input row with its result columns appended, replacing
any input column of the same name. Nothing else in the library depends on this package.
"""
