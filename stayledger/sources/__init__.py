"""Data sources and sinks: drop folders, CSV files, Parquet extracts and the warehouse."""
