"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator
preserves all input rows and columns and appends its output columns, overwriting any input column
with the same name. Empty input produces an empty result.
"""
