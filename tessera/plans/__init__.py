"""Query plans: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the project's tables as ``<name>.parquet``.  The plans are
thin: they read the tables they need and call the operators.
"""
