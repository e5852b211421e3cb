"""Readers and writers for CSV file drops, Parquet tables and relational databases."""
