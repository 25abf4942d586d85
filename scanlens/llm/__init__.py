"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with a ``text`` column and, where a unique key is needed, a ``doc_id``.
Operators that add columns overwrite existing columns of the same name and pass all others through.
"""
