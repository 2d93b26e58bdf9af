"""Precomputed aggregates for genre pages, profile pages and caching."""
