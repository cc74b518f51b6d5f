"""Ingestion and data quality for retail-banking transactions, on Apache Spark."""
