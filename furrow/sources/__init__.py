"""Readers and writers: Parquet tables, CSV files and reports, delivered CSV lines."""
