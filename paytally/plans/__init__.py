"""Core plans: order extracts, the payment summary, the card table and supporting queries.

A plan transforms source tables into a DataFrame without writing any output. ``queries`` provides
entry points that run each plan on a directory of Parquet tables, and ``sql`` has the equivalent
DuckDB SQL.
"""
