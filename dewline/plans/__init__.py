"""Predefined queries: functions that take a SparkSession and a directory of input tables.

The directory holds ``<table>.parquet`` for the tables in `dewline.sources.tables`. A query that
runs a job uses a new store in the cluster's shared directory and reads its result back from there;
the input is never modified. Each module has a ``_sql`` counterpart with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
