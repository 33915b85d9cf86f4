"""Batch jobs that move data between files, databases and model directories."""
