"""Data quality tests for the built tables, and audits that trace dropped, duplicated or mislabelled rows."""
