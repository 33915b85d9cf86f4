"""Readers and writers for Parquet tables, CSV files, series folders and relational databases."""
