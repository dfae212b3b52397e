"""Text corpus preparation for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Rows
with the same ``doc_id`` are treated as duplicates. ``queries`` applies each operator to a
directory of Parquet tables. Nothing else in the library depends on this package.
"""
