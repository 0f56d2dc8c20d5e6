"""Readers for the raw feeds: Parquet, CSV and SAS extracts."""
