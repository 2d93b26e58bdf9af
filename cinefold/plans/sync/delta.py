"""Derive the affected documents and required index actions from catalogue changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import matching_condition_names, coalesce_to_empty_array
from cinefold.model import LINK_TABLES, LinkTable
from cinefold.operators.joins import union_all
from cinefold.operators.rules import filter_valid_rows
from cinefold.operators.sieve import matching
from cinefold.operators.skew import estimated_bytes
from cinefold.plans.documents.collections import MOVIES, Collection, valid_entries
from cinefold.plans.documents.movies import MOVIE_FIELDS
from cinefold.plans.sync.index import DOCUMENT_KEY
from cinefold.plans.upkeep.changes import CatalogChanges
from cinefold.storage.parallel import run_in_parallel
from cinefold.storage.scratch import materialize

# A file of this size holds about 100 random ids, few enough to inline as literals in a filter.
_FEW_IDS_BYTES = 4096
_FEW_IDS = 100


def _affected_film_ids(
    base: Catalog, changes: CatalogChanges, link: LinkTable
) -> DataFrame:
    """Return the film `id` from every version of each link that changed or whose target changed.

    Earlier versions are included because reassigning a link also changes its previous film.
    """
    columns = ["id", "film_work_id", link.target_key]
    versions = (
        base[link.name].select(*columns).union(changes.of(link.name).select(*columns))
    )
    changed_keys = changes.ids(link.name), changes.ids(link.target).toDF(
        link.target_key
    )
    affected_links = union_all(matching(versions, keys) for keys in changed_keys)
    return affected_links.select(F.col("film_work_id").alias("id"))


def touched_films(base: Catalog, changes: CatalogChanges) -> DataFrame:
    """Return the ids of the films whose documents may be affected by the changes.

    The ids are materialized. A small set is collected to the driver so that it can be pushed down
    as a filter for file skipping.
    """
    linked_film_ids = (_affected_film_ids(base, changes, link) for link in LINK_TABLES)
    ids = materialize(
        union_all([changes.ids("film_work"), *linked_film_ids]).distinct()
    )
    if estimated_bytes(ids) > _FEW_IDS_BYTES:
        return ids
    local_ids = ids.coalesce(1).limit(_FEW_IDS + 1).toArrow()
    return (
        ids.sparkSession.createDataFrame(local_ids)
        if len(local_ids) <= _FEW_IDS
        else ids
    )


def movie_delta(catalog: Catalog, changes: CatalogChanges) -> DataFrame:
    """Return the movie documents that the changes add, remove or modify.

    The columns are `id`, `change`, the changed `fields`, and the new `body`, which is null for a
    removal. Only affected documents are built, once before and once after applying the changes.
    """
    film_ids = touched_films(catalog, changes)

    def build_documents(snapshot: Catalog) -> DataFrame:
        return filter_valid_rows(
            MOVIES.check(MOVIES.build(snapshot.for_documents("film_work", film_ids)))
        )

    before, after = run_in_parallel(
        film_ids.sparkSession, build_documents, [catalog, changes.laid_over(catalog)]
    )
    before = before.select("id", F.struct(*MOVIE_FIELDS).alias("old"))
    after = after.withColumn("present", F.lit(True))
    in_before = F.col("old").isNotNull()
    in_after = F.col("present").isNotNull()
    changed_fields = matching_condition_names(
        {field: ~F.col("old")[field].eqNullSafe(F.col(field)) for field in MOVIE_FIELDS}
    )
    compared = before.join(after, "id", "full").select(
        "id",
        F.when(~in_before, "added")
        .when(~in_after, "removed")
        .otherwise("changed")
        .alias("change"),
        coalesce_to_empty_array(F.when(in_before & in_after, changed_fields)).alias(
            "fields"
        ),
        F.when(in_after, MOVIES.body()).alias("body"),
    )
    return compared.filter((F.col("change") != "changed") | (F.size("fields") > 0))


def build_reconciliation_entries(
    catalog: Catalog, documents: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return the upserts and deletes (null `body`) that reconcile the index with the catalogue."""
    collection_docs = documents.filter(
        F.col("index_name").isin([collection.name for collection in collections])
    )
    stored = collection_docs.select(*DOCUMENT_KEY, F.col("body").alias("stored"))
    joined = valid_entries(catalog, collections).join(stored, DOCUMENT_KEY, "full")
    return joined.filter(
        F.col("body").isNull() | ~F.col("body").eqNullSafe(F.col("stored"))
    ).drop("stored")
