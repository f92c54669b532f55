"""Readers and writers: Parquet source tables, CSV exports, published tables."""
