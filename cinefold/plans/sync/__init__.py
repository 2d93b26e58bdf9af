"""Synchronization of the search index with the catalogue, and consistency audits."""
