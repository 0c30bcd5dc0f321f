"""Reading and writing tables: raw Parquet inputs, CSV, Parquet layers and SQL views."""
