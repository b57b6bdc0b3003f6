"""Reports implemented as DataFrame transformations. ``catalog`` runs each of them on a data directory.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries, used as a reference in tests.
"""
