"""Operators that turn a text corpus into training data for language models.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Reporting operators
return ``doc_id`` plus their own output columns, regardless of the other input columns. Operators
that filter or edit documents preserve the input columns.
"""
