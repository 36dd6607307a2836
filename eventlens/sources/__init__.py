"""Readers: Parquet tables with declared schemas, text and CSV files, topics, databases."""
