"""Reading and writing tables: Parquet folders, the session catalog and JDBC."""
