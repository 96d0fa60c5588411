"""LLM training data preparation: filtering, deduplication, redaction, tokenization, archiving and search."""
