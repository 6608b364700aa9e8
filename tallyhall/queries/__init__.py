"""Predefined queries. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

Queries that persist data take a ``warehouse_dir``. If it is omitted, they use a new directory under
``spark.checkpoint.dir``; otherwise they resume from its existing state. Queries that read landed files take a
``landing_dir``, a directory tree to use instead of the ``landed_files`` table.

A constant named after a query with the suffix ``_SQL`` holds its reference implementation in plain DuckDB SQL
over the same tables, not optimized for scale. The tests compare the two results.
"""
