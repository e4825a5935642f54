"""Structured Streaming jobs that keep plain Parquet tables up to date."""
