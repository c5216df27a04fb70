"""Readers and writers for CSV files, Parquet datasets, catalog tables and the model store."""
