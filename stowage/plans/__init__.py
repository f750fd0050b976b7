"""Predefined jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs write to a new directory under ``spark.checkpoint.dir``, unless they take a ``home`` argument.
Each ``*_sql`` module holds the DuckDB reference queries for the matching job module, which the tests
use to compute expected results.
"""
