"""Jobs over a source folder of Parquet tables, and SQL statements of their results."""
