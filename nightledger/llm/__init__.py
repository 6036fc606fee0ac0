"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Unless documented otherwise, ``docs``
has the columns ``doc_id`` (bigint) and ``text`` (string).
"""
