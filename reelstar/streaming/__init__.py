"""Structured Streaming jobs that update lake tables from snapshot lines and rating readings."""
