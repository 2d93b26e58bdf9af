"""Storage layer for jobs: shared folders, intermediate results and published tables."""
