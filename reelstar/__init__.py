"""Reelstar: a film and television catalogue warehouse on Apache Spark."""

__version__ = "0.1.0"
