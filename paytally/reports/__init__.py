"""Reports for finance, risk and operations, built on the same orders as the summary.

``queries`` provides entry points that run each report on a directory of Parquet tables. ``sql``
contains DuckDB reference queries for the reports with exact results.
"""
