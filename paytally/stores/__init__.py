"""Storage for tables maintained by jobs, backed by Parquet or a warehouse database."""
