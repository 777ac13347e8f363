"""Structured Streaming jobs. Each stores a checkpoint in its table's folder and resumes from it on restart."""
