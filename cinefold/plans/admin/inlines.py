"""Inline credit and genre rows for a film's edit page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import LINK_TABLES
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import add_group_row_number
from cinefold.plans.documents.flat import labelled_links


def inline_links(catalog: Catalog) -> DataFrame:
    """Return the labelled links of all existing films, numbered per film and link table."""
    links = union_all(labelled_links(catalog, link_table) for link_table in LINK_TABLES)
    numbered = add_group_row_number(
        lookup_join(links, catalog.films(), "film_id", "left_semi"),
        ["link_table", "film_id"],
        ["id"],
        "position",
        sized_like=union_all(map(catalog.links, LINK_TABLES)),
    )
    return numbered.select(
        "link_table",
        F.col("id").alias("link_id"),
        "film_id",
        F.col("position").cast("int"),
        "target_id",
        F.col("found_id").isNotNull().alias("target_found"),
        "label",
        "role",
    )
