"""Readers and writers: Parquet tables, CSV files and catalog tables."""
