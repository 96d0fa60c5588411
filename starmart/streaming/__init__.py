"""File-based streaming versions of the batch loads and reports, with exactly-once semantics."""
