"""The steps of an incremental sync as standalone jobs, for previewing the next run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.job import job
from cinefold.model import LINK_TABLES
from cinefold.operators.joins import union_all
from cinefold.operators.rules import filter_valid_rows
from cinefold.plans.documents.collections import configure_collections
from cinefold.plans.documents.movies import build_movie_documents
from cinefold.plans.sync.feeds import (
    summarize_backlog,
    changed_since,
    union_entities,
    feed_order,
    links_to_changed,
)
from cinefold.plans.sync.run import build_pending_entries
from cinefold.plans.sync.state import uniform_watermarks
from cinefold.sinks.bulk_files import read_bulk_files, write_bulk_files
from cinefold.sinks.delivery import Receiver, deliver
from cinefold.sinks.receivers import DryRunReceiver
from cinefold.snapshot import LAST_SYNC
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.scratch import output_folder
from cinefold.storage.store import open_store


@job
def changed_rows(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """List the films, people and genres that were modified strictly after the watermark."""
    changed_entities = changed_since(
        union_entities(read_catalog(spark, data_dir)), since
    )
    return changed_entities.select("source", "id", "label", "modified")


@job
def latest_related_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film with the latest `modified` timestamps of its people and of its genres."""
    catalog = read_catalog(spark, data_dir)
    films = catalog.film_work.select("id", "modified")
    for link in LINK_TABLES:
        links_by_film = links_to_changed(catalog, link, None).groupBy("id")
        films = films.join(
            links_by_film.agg(F.max("modified").alias(f"{link.target}_modified")),
            "id",
            "left",
        )
    return films


@job
def next_watermarks(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """Compute each table's next watermark. Watermarks never decrease."""
    return summarize_backlog(read_catalog(spark, data_dir), since).select(
        "source", "watermark"
    )


@job
def ordered_film_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all films by their own `modified` timestamp, nulls last."""
    films = read_table(spark, data_dir, "film_work")
    return films.select("id", "title", "modified").orderBy(*feed_order())


@job
def changed_film_documents(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """Rebuild the movie documents of the films whose own row changed."""
    catalog = read_catalog(spark, data_dir)
    changed_films = changed_since(catalog.film_work, since)
    documents = build_movie_documents(
        catalog.around_films(changed_films).with_tables(film_work=changed_films)
    )
    return documents.join(changed_films.select("id", "modified"), "id")


@job
def changed_genre_documents(
    spark: SparkSession, data_dir: str, since: datetime = LAST_SYNC
) -> DataFrame:
    """Rebuild the documents of the genres that changed."""
    return changed_since(read_table(spark, data_dir, "genre"), since).select(
        "id", "name", "modified"
    )


def _pending_documents(
    spark: SparkSession, data_dir: str, since: datetime, films_per_part: int | None
) -> DataFrame:
    """Build the valid documents that need syncing.

    Deletes, including those of obsolete document parts, are left to `index_reconcile`.
    """
    catalog = read_catalog(spark, data_dir)
    return union_all(
        filter_valid_rows(
            build_pending_entries(catalog, collection, uniform_watermarks(since))
        )
        for collection in configure_collections(films_per_part=films_per_part)
    )


@job
def incremental_bulk_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_SYNC,
    films_per_part: int | None = None,
) -> DataFrame:
    """Export the pending documents as bulk-load files, and return the files' contents."""
    folder = output_folder(spark, output_dir)
    write_bulk_files(_pending_documents(spark, data_dir, since, films_per_part), folder)
    return read_bulk_files(folder)


@job
def incremental_bulk_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_SYNC,
    receiver: Receiver = DryRunReceiver(),
    films_per_part: int | None = None,
) -> DataFrame:
    """Send the pending documents in bulk requests. Without a receiver this is a dry run."""
    documents = _pending_documents(spark, data_dir, since, films_per_part)
    return deliver(documents, receiver, open_store(spark, output_dir)).drop("request")
