"""Batch jobs that load, audit and report on the data.

Each ``*_sql`` module provides DuckDB reference queries for the corresponding job module. Tests compare the
results of the two; the jobs themselves never run that SQL.
"""
