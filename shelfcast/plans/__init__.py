"""Predefined queries over a directory of the standard tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
output use a unique path under `spark.checkpoint.dir`; call `jobs` directly to choose the path. Each
module has a matching `_sql` module with the DuckDB reference queries that tests compare against.
"""
