"""Batch computation of read API responses: film records, list pages and request log replay."""
