"""Collect, clean, store and analyse job postings on Apache Spark."""

__version__ = "0.1.0"
