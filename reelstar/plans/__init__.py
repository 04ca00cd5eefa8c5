"""Warehouse jobs: profile, ingest, clean, model, merge, validate, export, load and serve."""
