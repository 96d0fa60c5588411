"""Data quality checks on delivered files, the source table and the gold tables, used to validate a load."""
