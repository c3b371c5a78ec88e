"""Batch jobs that keep stored tables up to date. Loads, refreshes and merges are idempotent.

``queries`` runs the jobs on a directory of Parquet tables and returns their stored output, and
``sql`` defines the equivalent DuckDB queries.
"""
