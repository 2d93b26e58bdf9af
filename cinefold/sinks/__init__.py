"""Sinks that export results to other systems: JSON files, bulk-load files and bulk requests."""
