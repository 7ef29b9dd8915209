"""Predefined queries over a directory of Parquet tables, each of the form ``f(spark, data_dir)``.

Queries that write files use a new output directory on the cluster's shared storage. Each module's
``*_sql`` counterpart holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
