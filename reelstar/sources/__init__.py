"""Readers and writers for source files, web pages and data lake tables."""
