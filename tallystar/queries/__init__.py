"""Entry points that run each job and report on a directory of exported Parquet tables.

Each takes `(spark, data_dir)` and returns a DataFrame. The input is never modified: a query that
writes data gets its own store in the cluster's shared scratch space. The `sql` directory holds
independent DuckDB queries that define the expected output of every query with an exact result.
"""
