"""Reading and writing the tables: schema checks, Parquet scans and safe writes."""
