"""Operators that turn a raw text corpus into training data.

Documents are passed as a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns never affect the
result. Operators that add columns to their input overwrite any existing columns with the same name.
"""
