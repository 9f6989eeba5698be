"""Readers and writers for Parquet tables, the catalog, landing files and ZIP archives."""
