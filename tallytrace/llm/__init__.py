"""Operators that turn a text corpus into training data for language models.

This package depends on shared helpers from the rest of the library, which never imports it.
``catalog`` applies each operator to the tables in a data directory.
"""
