"""Batch jobs, with one package per domain.

In each package, the core modules transform DataFrames, ``queries`` binds them to a directory of tables,
and ``sql`` holds the equivalent DuckDB queries that the tests use as a reference.
"""
