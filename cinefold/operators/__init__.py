"""Generic, domain-independent DataFrame transformations.

All of them tolerate data skew, where a single key holds a large share of the rows.
"""
