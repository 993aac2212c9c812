"""Prepare text corpora for language model training.

Operators read the ``doc_id`` and ``text`` columns of a documents table, or ``page_id``, ``url``
and ``html`` of a pages table, and ignore all other columns regardless of name. Null text is
treated as empty. Nothing else in the library depends on this package.
"""
