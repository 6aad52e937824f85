"""Readers and writers for CSV files, Parquet warehouses, catalog tables, databases and the shared scratch folder."""
