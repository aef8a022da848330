"""Predefined queries over a directory of source tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that wrap a job write to the application's scratch directory and return the output table. Each topic has a
``<topic>_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
