"""A vehicle-sales data mart on PySpark: ingestion, incremental loads, a star schema and downstream jobs."""

__version__ = "0.1.0"
