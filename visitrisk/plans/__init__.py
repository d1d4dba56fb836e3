"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to a scratch directory; call the job directly to choose the output path. Each group has a
matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
