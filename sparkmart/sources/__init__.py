"""Reading and writing tables: Parquet, CSV, JDBC and append-only audit tables."""
