"""Data sources: Parquet tables, a relational database and raw order files."""
