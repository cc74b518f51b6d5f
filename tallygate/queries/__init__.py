"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries apply the library to the tables defined in ``dataset``. Those that write use a sandbox
warehouse and return the results read back from it; the data directory is never modified.
"""
