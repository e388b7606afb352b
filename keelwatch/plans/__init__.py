"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)``, passes the required tables to an operator, analysis or job,
and returns a DataFrame. Jobs write to the session's shared directory, and the query returns the
written output. Where a query can be expressed in SQL, the matching ``_sql`` module provides a
DuckDB reference implementation, and the tests compare the two results.
"""
