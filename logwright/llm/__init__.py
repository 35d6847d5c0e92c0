"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column. Other columns are ignored
or passed through unchanged, regardless of name. ``plans`` runs each operator on a directory of tables.
"""
