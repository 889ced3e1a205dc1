"""Writers: CSV and JSON exports, keyed Parquet tables and SQL database tables."""
