"""Readers and writers for Parquet tables, text files and versioned tables."""
