"""Standalone jobs for the columns and filters of the admin list views, without pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.job import job
from cinefold.operators.joins import union_all
from cinefold.plans.admin.lists import FILM_LIST, NAME_LISTINGS, Listing
from cinefold.sources.tables import read_catalog, read_table


def _entries_for_filter(
    spark: SparkSession, data_dir: str, listing: Listing, filter_column: str
) -> DataFrame:
    views = read_table(spark, data_dir, "admin_searches").filter(
        F.col(filter_column).isNotNull()
    )
    entries = listing.entries(read_catalog(spark, data_dir), views, filter_column)
    return entries.select("search_id", filter_column, "id", *listing.shown)


@job
def listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every film, person and genre with only the columns shown in its list view."""
    catalog = read_catalog(spark, data_dir)
    return union_all(
        listing.rows(catalog).select(
            F.lit(listing.entity).alias("entity"), "id", *listing.shown
        )
        for listing in (FILM_LIST, *NAME_LISTINGS)
    )


@job
def type_filtered_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of every saved view that filters films by type."""
    return _entries_for_filter(spark, data_dir, FILM_LIST, "type_filter")


@job
def date_filtered_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of every saved view that filters films by date."""
    return _entries_for_filter(spark, data_dir, FILM_LIST, "date_filter")


@job
def name_filtered_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries of every saved view that filters people or genres by exact name."""
    return union_all(
        _entries_for_filter(spark, data_dir, listing, "name_filter")
        for listing in NAME_LISTINGS
    )


@job
def list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of every saved view."""
    catalog = read_catalog(spark, data_dir)
    views = read_table(spark, data_dir, "admin_searches")
    entries = union_all(
        listing.entries(catalog, views) for listing in (FILM_LIST, *NAME_LISTINGS)
    )
    entry_counts = entries.groupBy("search_id").agg(F.count("*").alias("total"))
    return (
        views.select("search_id", "entity")
        .join(entry_counts, "search_id", "left")
        .fillna({"total": 0})
    )
