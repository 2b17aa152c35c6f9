"""Runnable jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Each ``*_sql`` module holds independent DuckDB SQL reference implementations of the corresponding
jobs, which the tests use to verify their results.
"""
