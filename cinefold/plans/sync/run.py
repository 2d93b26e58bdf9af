"""A single resumable sync run from the catalog to the search index."""

import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import from_micros
from cinefold.model import LINK_TABLES
from cinefold.operators.joins import union_all
from cinefold.plans.documents.collections import COLLECTIONS, Collection
from cinefold.plans.sync.feeds import changed_since, find_stale_films
from cinefold.plans.sync.index import SearchIndex
from cinefold.plans.sync.state import SyncState, Watermarks, max_timestamp
from cinefold.sinks.delivery import Receiver, deliver_or_fail
from cinefold.storage.parallel import run_in_parallel
from cinefold.storage.scratch import materialize, scratch_scope
from cinefold.storage.store import TableStore

log = logging.getLogger(__name__)


def get_pending_ids(
    catalog: Catalog, collection: Collection, since: Watermarks
) -> DataFrame:
    """Return the `id` of each document in a collection affected by changes after the watermarks."""
    if collection.source == "film_work":
        return find_stale_films(catalog, since).select("id")
    return changed_since(catalog[collection.source], since[collection.source]).select(
        "id"
    )


def build_pending_entries(
    catalog: Catalog, collection: Collection, since: Watermarks
) -> DataFrame:
    """Build `Collection.entries` for only the documents that need syncing."""
    watermark = since[collection.source]
    if watermark is None:
        return collection.entries(catalog)
    ids = get_pending_ids(catalog, collection, since)
    if collection.source == "film_work":
        return collection.entries(catalog.for_documents("film_work", materialize(ids)))
    overrides = {
        collection.source: changed_since(catalog[collection.source], watermark)
    }
    filtered = (
        catalog.for_documents("person", ids)
        if collection.source == "person"
        else catalog
    )
    return collection.entries(filtered.with_tables(**overrides))


def run_sync(
    catalog: Catalog,
    index: SearchIndex,
    state: SyncState,
    lookback: timedelta = timedelta(0),
    receiver: Receiver | None = None,
    collections: Sequence[Collection] = COLLECTIONS,
    before_each: Callable[[Collection], None] = lambda collection: None,
) -> None:
    """Sync the index with the catalog, running a full load if there is no saved state.

    A full load replaces the collections, so it also removes deleted and newly invalid documents.

    The new watermarks are computed before any document is built, so a row saved during the run is
    picked up by the next one. They are persisted only after all collections are written. If the
    run fails, the next one idempotently rewrites the same documents.

    `lookback` rereads a window before the watermarks, to catch rows that became visible later than
    their timestamp. If `receiver` is given, the documents are also delivered to a search engine,
    and any rejected document fails the run.
    """
    saved_watermarks = state.load()
    since = {
        table: watermark and watermark - lookback
        for table, watermark in saved_watermarks.items()
    }
    new_watermarks = _compute_new_watermarks(catalog, since)
    changed_tables = set(new_watermarks)
    for table in sorted(changed_tables):
        log.info("%s has changes after %s", table, since[table] or "the beginning")
    previous_version = index.store.version
    full_load_tables = [
        table for table, watermark in since.items() if watermark is None
    ]
    catalog = catalog.staged([*full_load_tables, *(link.name for link in LINK_TABLES)])

    def deliver_actions(collection: Collection, actions: DataFrame) -> None:
        if receiver:
            receipt_store = TableStore(
                index.store.folder / "receipts" / collection.name
            )
            deliver_or_fail(actions, receiver, receipt_store)

    def sync_collection(collection: Collection) -> None:
        before_each(collection)
        is_full_load = collection.source in full_load_tables
        has_changes = not changed_tables.isdisjoint(collection.outdated_by)
        if has_changes:
            entries = build_pending_entries(catalog, collection, since)
            sources = _source_tables(catalog, collection)
            index.put(entries, collection.name, sources, all_new=previous_version == 0)
            if receiver:
                deliver_actions(
                    collection, index.written_after(previous_version, collection.name)
                )
        if previous_version and (is_full_load or has_changes and collection.parted_by):
            stale_keys = index.keys_up_to(previous_version, collection.name)
            if not is_full_load:
                pending_ids = get_pending_ids(catalog, collection, since)
                stale_keys = stale_keys.join(
                    pending_ids,
                    collection.source_id() == pending_ids["id"],
                    "left_semi",
                )
            delete_keys(collection, materialize(stale_keys))

    def delete_keys(collection: Collection, keys: DataFrame) -> None:
        if not keys.isEmpty():
            indexed_keys = keys.filter(F.col("table") == "documents")
            deliver_actions(
                collection, indexed_keys.withColumn("body", F.lit(None).cast("string"))
            )
            index.remove(keys, collection.name)

    with scratch_scope():
        run_in_parallel(index.store.spark, sync_collection, collections)
    if changed_tables:
        state.save(
            {
                table: max_timestamp(watermark, new_watermarks.get(table))
                for table, watermark in saved_watermarks.items()
            }
        )


def _source_tables(catalog: Catalog, collection: Collection) -> list[DataFrame]:
    """Return a collection's main inputs: its source table and the link tables that reference it."""
    link_names = (
        link.name
        for link in LINK_TABLES
        if collection.source in ("film_work", link.target)
    )
    return [catalog[table] for table in (collection.source, *link_names)]


def _compute_new_watermarks(catalog: Catalog, since: Watermarks) -> Watermarks:
    """Return the maximum `modified` timestamp of each table that has rows to sync."""
    changed_rows = union_all(
        changed_since(catalog.stamps(table), watermark).withColumn(
            "source", F.lit(table)
        )
        for table, watermark in since.items()
    )
    max_modified = changed_rows.groupBy("source").agg(F.unix_micros(F.max("modified")))
    return {table: from_micros(micros) for table, micros in max_modified.collect()}
