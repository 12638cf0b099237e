"""Predefined queries over a directory of badge tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains ``<table>.parquet``
for each table described in the README. Publishing queries write to a new directory under
``spark.checkpoint.dir`` and return results read back from it.

``sql/`` contains equivalent DuckDB queries, used to verify the results independently.
"""
