"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames, usually with the columns ``doc_id`` and ``text``; ``queries`` applies each to
a folder of tables. Nothing else in the library depends on this package.
"""
