"""Catalog ingestion from a database or from dump files."""
