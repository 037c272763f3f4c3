"""Readers and writers for transaction data: Parquet tables, CSV files and raw line archives."""
