"""Scalar and aggregate expressions.

Each function takes Spark SQL expression strings (usually just column names) and returns one. They can be nested, work
in `selectExpr`, `where` and `spark.sql`, and need only one JVM call regardless of expression length.
"""
