"""Batch jobs that modify a warehouse or write files."""
