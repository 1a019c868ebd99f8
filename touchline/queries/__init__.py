"""Predefined queries over a directory of match tables. Each is a function taking ``(spark, data_dir)``.

A query that wraps a full job runs it in a new temporary directory and returns the output it wrote.
Each ``*_sql`` module provides the equivalent DuckDB SQL for its companion module, as a reference for tests.
"""
