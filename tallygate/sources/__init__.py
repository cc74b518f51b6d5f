"""Readers and writers for delimited text, Parquet tables, databases and the shared workspace."""
