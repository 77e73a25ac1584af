"""Reading feeds and writing tables: Parquet, CSV, catalog and JDBC."""
