"""Readers for external sources: CSV files, Parquet exports, and site logs and summaries."""
