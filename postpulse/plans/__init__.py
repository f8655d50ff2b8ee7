"""Predefined queries over a directory of tables.

Each public query function takes `(spark, data_dir)` and returns a DataFrame. Queries that write
data use a new directory under `spark.checkpoint.dir`. The accompanying `*_sql.py` modules define
equivalent DuckDB queries, which the tests use as a reference.
"""
