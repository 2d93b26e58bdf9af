"""Jobs that build, validate and deliver the search documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.arrays import coalesce_to_empty_array
from cinefold.functions.dates import is_after
from cinefold.job import job
from cinefold.operators.joins import union_all
from cinefold.operators.rules import is_valid, quarantine
from cinefold.plans.documents.collections import (
    COLLECTIONS,
    GENRES,
    MOVIES,
    PEOPLE,
    RATING_FIELD,
    configure_collections,
    valid_entries,
)
from cinefold.plans.documents.flat import credit_columns, flatten_films, genre_columns
from cinefold.plans.documents.movies import build_movie_documents
from cinefold.plans.documents.people import (
    build_person_document_parts,
    build_person_documents,
)
from cinefold.plans.documents.raw import load_documents, refused_table
from cinefold.sinks.bulk_files import BATCH_SIZE, read_bulk_files, write_bulk_files
from cinefold.sinks.delivery import Receiver, deliver
from cinefold.sinks.receivers import DryRunReceiver
from cinefold.snapshot import LAST_SYNC
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.scratch import output_folder
from cinefold.storage.store import Replace, TableStore, open_store


def _publish(
    store: TableStore, name: str, validated: DataFrame, key: list[str]
) -> DataFrame:
    """Write a collection and its quarantine table, then read both back with a `valid` flag."""
    store.commit(Replace(name, validated, key, quarantine(refused_table(name))))
    accepted = store.read(name).withColumn("valid", F.lit(True))
    quarantined = (
        store.read(refused_table(name)).drop("errors").withColumn("valid", F.lit(False))
    )
    return accepted.unionByName(quarantined)


@job
def movie_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one nested search document per film, and quarantine the invalid ones."""
    validated = MOVIES.check(build_movie_documents(read_catalog(spark, data_dir)))
    return _publish(open_store(spark, output_dir), MOVIES.name, validated, ["id"])


@job
def person_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each person's films per role, and quarantine documents with a null name or role."""
    validated = PEOPLE.check(build_person_documents(read_catalog(spark, data_dir)))
    return _publish(
        open_store(spark, output_dir), PEOPLE.name, validated, ["id", "role"]
    )


@job
def person_document_parts(
    spark: SparkSession, data_dir: str, films_per_part: int = 400
) -> DataFrame:
    """Split the person documents into parts of at most `films_per_part` films."""
    return build_person_document_parts(read_catalog(spark, data_dir), films_per_part)


@job
def genre_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = LAST_SYNC,
) -> DataFrame:
    """Publish one document per genre, and flag those modified after `since` for the next sync."""
    validated = GENRES.check(
        read_table(spark, data_dir, "genre").select("id", "name", "modified")
    )
    published = _publish(open_store(spark, output_dir), GENRES.name, validated, ["id"])
    return published.withColumn("changed", is_after(F.col("modified"), since))


@job
def bulk_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_file: int = BATCH_SIZE,
    films_per_part: int | None = None,
) -> DataFrame:
    """Export every valid document to bulk-load files, and return the files' contents."""
    folder = output_folder(spark, output_dir)
    collections = configure_collections(films_per_part=films_per_part)
    write_bulk_files(
        valid_entries(read_catalog(spark, data_dir), collections), folder, per_file
    )
    return read_bulk_files(folder)


@job
def bulk_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    receiver: Receiver = DryRunReceiver(unsteady=(GENRES.name,)),
    films_per_part: int | None = None,
) -> DataFrame:
    """Send every valid document in bulk requests, and report each document's delivery status.

    The default receiver performs a dry run that simulates an outage of the smallest collection.
    """
    collections = configure_collections(films_per_part=films_per_part)
    documents = valid_entries(read_catalog(spark, data_dir), collections)
    return deliver(documents, receiver, open_store(spark, output_dir))


@job
def document_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load logged JSON documents into typed tables, and report schema violations by field."""
    store = open_store(spark, output_dir)
    load_documents(read_table(spark, data_dir, "index_writes"), store)
    names = [collection.name for collection in COLLECTIONS]
    stored = union_all(
        map(store.read, [*names, *map(refused_table, [*names, "unknown"])])
    )
    return stored.withColumn("errors", coalesce_to_empty_array("errors")).select(
        "write_id",
        "index_name",
        is_valid().alias("valid"),
        "errors",
        F.when(is_valid(), F.col(RATING_FIELD)).alias(RATING_FIELD),
    )


@job
def film_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog to one row per film, credit and genre link, for reporting tools."""
    catalog = read_catalog(spark, data_dir)
    return flatten_films(catalog, credit_columns(catalog), genre_columns(catalog))
