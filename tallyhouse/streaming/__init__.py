"""Continuous ingestion of staged files and continuous merges of change feeds."""
