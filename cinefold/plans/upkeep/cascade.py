"""Cascading deletes of films, people and genres and their links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import ENTITY_TABLES, LINK_TABLES, LinkTable
from cinefold.operators.joins import flag_matches, union_all
from cinefold.operators.sieve import apply_to_candidates
from cinefold.storage.scratch import materialize


def _ids_for_table(keys: DataFrame, table: str) -> DataFrame:
    return keys.filter(F.col("table") == table).select("id")


def filter_existing_keys(catalog: Catalog, keys: DataFrame) -> DataFrame:
    """Return the (`table`, `id`) keys that match a film, person or genre in the catalog."""
    existing_keys = (
        catalog[table]
        .select(F.lit(table).alias("table"), "id")
        .join(_ids_for_table(keys, table), "id", "left_semi")
        for table in ENTITY_TABLES
    )
    return materialize(union_all(existing_keys))


def mark_deleted(catalog: Catalog, keys: DataFrame) -> dict[str, DataFrame]:
    """Return all five tables with a deletion `cause` column, which is null for retained rows.

    `keys` holds the distinct `table` and `id` of the films, people and genres to delete. Their rows
    are marked 'direct'. Links are marked 'film', 'target' or 'both', depending on which of the rows
    they reference is deleted.
    """

    def mark_entities(table: str) -> DataFrame:
        flagged = flag_matches(
            catalog[table], _ids_for_table(keys, table), "id", "gone"
        )
        return flagged.withColumn("cause", F.when(F.col("gone"), "direct")).drop("gone")

    def mark_links(link: LinkTable) -> DataFrame:
        deleted_ids = {
            "film": _ids_for_table(keys, "film_work").toDF("film_work_id"),
            "target": _ids_for_table(keys, link.target).toDF(link.target_key),
        }

        def flag_deleted_references(df: DataFrame) -> DataFrame:
            for flag_col, ids in deleted_ids.items():
                df = flag_matches(df, ids, ids.columns, flag_col)
            return df

        flagged = apply_to_candidates(
            catalog[link.name], flag_deleted_references, *deleted_ids.values()
        )
        film_deleted = F.col("film")
        target_deleted = F.col("target")
        cause = (
            F.when(film_deleted & target_deleted, "both")
            .when(film_deleted, "film")
            .when(target_deleted, "target")
        )
        return flagged.withColumn("cause", cause).drop(*deleted_ids)

    entities = {table: mark_entities(table) for table in ENTITY_TABLES}
    return entities | {link.name: mark_links(link) for link in LINK_TABLES}
