"""Jobs that sync the search index, list pending changes, and audit the result."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.dates import timestamp_literal
from cinefold.job import job
from cinefold.model import CREDITS, GENRE_LINKS
from cinefold.operators.joins import union_all
from cinefold.operators.rules import with_valid_flag
from cinefold.plans.documents.collections import (
    GENRES,
    MOVIES,
    PEOPLE,
    configure_collections,
)
from cinefold.plans.documents.people import PERSON_FIELDS, build_person_documents
from cinefold.plans.sync import audits, feeds
from cinefold.plans.sync.delta import movie_delta, build_reconciliation_entries
from cinefold.plans.sync.drill import run_sync_and_report
from cinefold.plans.sync.index import DOCUMENT_KEY, SearchIndex, last_writes
from cinefold.plans.sync.run import run_sync
from cinefold.plans.sync.state import SyncState, uniform_watermarks
from cinefold.plans.upkeep.changes import CatalogChanges
from cinefold.sinks.bulk_files import BATCH_SIZE, read_bulk_files, write_bulk_files
from cinefold.sinks.delivery import Receiver, deliver_or_fail
from cinefold.snapshot import LAST_SYNC
from cinefold.sources.tables import (
    read_catalog,
    read_edit_logs,
    read_in_parts,
    read_table,
)
from cinefold.storage.folders import VERSION
from cinefold.storage.location import Location
from cinefold.storage.scratch import materialize, output_folder
from cinefold.storage.store import open_store


@job
def sync_full_load(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    state_dir: str | None = None,
    films_per_part: int | None = None,
) -> DataFrame:
    """Load the full catalog into a new index, and list every document as indexed or rejected."""
    index = SearchIndex(output_folder(spark, index_dir))
    state = SyncState(output_folder(spark, state_dir))
    collections = configure_collections(films_per_part=films_per_part)
    run_sync(read_catalog(spark, data_dir), index, state, collections=collections)
    indexed = index.documents().select(
        *DOCUMENT_KEY, F.lit("indexed").alias("status"), "body"
    )
    rejected = index.quarantined().select(
        *DOCUMENT_KEY, F.lit("rejected").alias("status")
    )
    return union_all([indexed, rejected]).withColumn(
        "watermark", timestamp_literal(state.position())
    )


@job
def sync_incremental(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    state_dir: str | None = None,
    since: datetime = LAST_SYNC,
    films_per_part: int | None = None,
) -> DataFrame:
    """Incrementally sync an index, and list every document as inserted, replaced or kept.

    The first run bootstraps from a previous sync: the index is restored from its write log, and
    the watermarks are initialized to `since`.
    """
    index = SearchIndex(output_folder(spark, index_dir))
    state = SyncState(output_folder(spark, state_dir))
    if not index.store.version:
        state.start_at(since)
        index.apply_writes(read_table(spark, data_dir, "index_writes"))
    previous_docs = index.documents()
    previous_version = index.store.version
    collections = configure_collections(films_per_part=films_per_part)
    run_sync(read_catalog(spark, data_dir), index, state, collections=collections)

    documents = index.documents_with(
        previous_docs.select(*DOCUMENT_KEY, F.lit(True).alias("existed"))
    )
    outcome = F.when(F.col(VERSION) <= previous_version, "kept").when(
        F.col("existed"), "replaced"
    )
    return documents.select(
        *DOCUMENT_KEY,
        outcome.otherwise("inserted").alias("outcome"),
        "body",
        timestamp_literal(state.position()).alias("watermark"),
    )


@job
def sync_restart_after_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_SYNC,
) -> DataFrame:
    """Simulate failure recovery with three runs: a partial failure, a retry, and a no-op."""
    folder = output_folder(spark, output_dir)
    SyncState(folder / "state").start_at(since)
    catalog = read_catalog(spark, data_dir)
    return union_all(
        run_sync_and_report(catalog, folder, fail_before).select(
            F.lit(run).alias("run"), "*"
        )
        for run, fail_before in enumerate([(PEOPLE, GENRES), (), ()], start=1)
    )


@job
def index_upsert(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the document write log into an index in batches, with last-write-wins semantics."""
    index = SearchIndex(output_folder(spark, index_dir))
    writes = read_in_parts(spark, data_dir, "index_writes", batches)
    for batch_id in range(batches):
        index.apply_writes(writes.filter(F.col("part") == batch_id))
    return (
        index.documents_with(index.write_counts()).dropna(subset="writes").drop(VERSION)
    )


@job
def film_feed_batches(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_SYNC,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Sort the full and incremental film feeds by modification time and split them into batches."""
    return feeds.feed_batches(
        read_table(spark, data_dir, "film_work"), since, batch_size
    )


@job
def changed_films_by_person(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_SYNC,
    changed_members_only: bool = False,
) -> DataFrame:
    """Rebuild the movie documents that reference a changed person."""
    catalog = read_catalog(spark, data_dir)
    documents = feeds.build_affected_documents(
        catalog, CREDITS, since, changed_members_only
    )
    return documents.withColumnRenamed("changed", "changed_people")


@job
def changed_films_by_genre(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_SYNC,
    changed_members_only: bool = False,
) -> DataFrame:
    """Rebuild the movie documents that reference a changed genre."""
    catalog = read_catalog(spark, data_dir)
    documents = feeds.build_affected_documents(
        catalog, GENRE_LINKS, since, changed_members_only
    )
    return documents.withColumnRenamed("changed", "changed_genres")


@job
def changed_person_documents(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """Rebuild the documents of changed people, including all their roles."""
    catalog = read_catalog(spark, data_dir)
    changed_people = feeds.changed_since(catalog.person, since)
    filtered_catalog = catalog.around_people(changed_people).with_tables(
        person=changed_people
    )
    validated = PEOPLE.check(build_person_documents(filtered_catalog, "modified"))
    return with_valid_flag(validated).select(*PERSON_FIELDS, "valid", "modified")


@job
def change_feed_union(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """List the distinct films that the next sync must rebuild, with the reasons."""
    return feeds.find_stale_films(
        read_catalog(spark, data_dir), uniform_watermarks(since)
    )


@job
def sync_watermarks(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """Report each table's backlog and the watermark that the next sync will save."""
    return feeds.summarize_backlog(read_catalog(spark, data_dir), since)


@job
def movie_index_delta(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the minimal set of index and delete actions for the pending edits as bulk files."""
    changes = CatalogChanges.from_logs(read_edit_logs(spark, data_dir)).netted()
    delta = materialize(movie_delta(read_catalog(spark, data_dir), changes))
    write_bulk_files(MOVIES.addressed(delta), output_folder(spark, output_dir))
    return delta.drop("body")


def _stored_documents(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> DataFrame:
    """Read documents from the index in `index_dir` if given, otherwise replay the write log."""
    if index_dir:
        return SearchIndex(Location(spark, index_dir)).documents()
    return last_writes(read_table(spark, data_dir, "index_writes"))


@job
def index_reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    receiver: Receiver | None = None,
    films_per_part: int | None = None,
) -> DataFrame:
    """Write the bulk actions that reconcile all three collections with the catalog.

    This repairs what a watermark-based sync misses: deleted rows, new links and late commits. The
    actions are also delivered to `receiver`, if given, and only then applied to the index in
    `index_dir`, if given.
    """
    stored_docs = _stored_documents(spark, data_dir, index_dir)
    folder = output_folder(spark, output_dir)
    collections = configure_collections(films_per_part=films_per_part)
    entries = build_reconciliation_entries(
        read_catalog(spark, data_dir), stored_docs, collections
    )
    write_bulk_files(entries, folder)
    actions = read_bulk_files(folder)
    if receiver:
        deliver_or_fail(actions, receiver, open_store(spark))
    if index_dir:
        SearchIndex(Location(spark, index_dir)).apply_actions(actions)
    return actions


@job
def index_drift_audit(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find missing, orphaned, unreadable and stale documents in the movie index."""
    stored_docs = _stored_documents(spark, data_dir, index_dir)
    return audits.detect_index_drift(read_catalog(spark, data_dir), stored_docs)


@job
def unsynced_link_audit(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """Find documents that remain stale because adding a link updates no `modified` timestamp."""
    return audits.unsynced_links(read_catalog(spark, data_dir), since)


@job
def late_edit_audit(
    spark: SparkSession, data_dir: str, poll_every: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find the edits that a polling sync misses, to help size its lookback window."""
    return audits.find_late_edits(read_edit_logs(spark, data_dir), poll_every)


@job
def rename_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movie documents that must be rebuilt for each pending person or genre edit."""
    name_edits = read_table(spark, data_dir, "name_edits")
    return audits.rebuilds_per_name_edit(read_catalog(spark, data_dir), name_edits)
