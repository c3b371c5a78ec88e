"""Payment data sources: Parquet directories, catalogs, relational databases and CSV files."""
