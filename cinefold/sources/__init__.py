"""Readers for the catalogue and its logs, always with explicit schemas."""
