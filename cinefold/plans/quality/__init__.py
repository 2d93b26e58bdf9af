"""Data quality checks for the catalog, and deduplication of its links and entities."""
