"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Each module has a matching `*_sql` module with equivalent DuckDB SQL; the tests compare their results.
"""
