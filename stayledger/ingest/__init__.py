"""Pre-load validation of delivered CSV files and ingestion into the raw bronze tables."""
