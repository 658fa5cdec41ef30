"""Named queries, each taking a SparkSession and a directory of raw tables.

Queries that run a job write its output to a scratch directory; use the CLI to persist job output. `sql/` contains an
independent DuckDB implementation of every query that can be expressed in SQL.
"""
