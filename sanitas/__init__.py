"""Spark jobs for a public-health network: ingest, clean, validate, allocate, report."""

__version__ = "0.1.0"
