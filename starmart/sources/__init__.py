"""Data sources and sinks: delivered files, databases, Parquet folders and catalog tables."""
