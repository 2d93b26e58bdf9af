"""Spark jobs for a film catalogue: search documents, sync, read API, maintenance and audits."""

from cinefold.catalog import Catalog
from cinefold.session import build_session, tune_session
from cinefold.sources.tables import read_catalog, read_table

__all__ = ["Catalog", "build_session", "read_catalog", "read_table", "tune_session"]
