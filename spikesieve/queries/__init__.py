"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables defined in ``sources.tables``. Queries that wrap a write job run
it in a new scratch directory and return its output; the data directory is never modified.
"""
