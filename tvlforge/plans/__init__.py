"""Runnable queries and jobs: each takes ``(spark, data_dir)`` plus optional parameters.

``data_dir`` holds one Parquet file per input table.  Defaults that depend on
the data (the as-of day, a protocol name) are derived from the tables.
"""
