"""Reading and writing files: Parquet tables, CSV, ZIP archives and path patterns."""
