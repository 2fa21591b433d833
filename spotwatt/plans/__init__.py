"""Predefined queries. Each takes a SparkSession and the input data directory and returns a DataFrame.

Queries use the default settings and write any output to a new scratch workspace.
Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as the reference in tests.
"""
