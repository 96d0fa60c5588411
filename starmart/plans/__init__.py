"""Jobs that build and maintain a mart: ingestion, bronze, silver, gold, and repairs between runs."""
