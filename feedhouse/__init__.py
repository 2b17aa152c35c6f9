"""Vehicle-market feeds on Spark: ingestion, history, an insert-only warehouse and reports."""

__version__ = "0.1.0"
