"""Batch pipelines for the catalog, with one package per domain.

In each package, `jobs.py` defines the runnable jobs, which read tables from a directory and publish
their results. The other modules hold DataFrame transformations, and `sql/` specifies the results.
"""
