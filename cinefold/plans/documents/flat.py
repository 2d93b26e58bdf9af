"""Denormalized, outer-joined catalog views for reporting tools that cannot read nested data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.model import CREDITS, GENRE_LINKS, LinkTable
from cinefold.operators.joins import lookup_join, join_child_tables


def labelled_links(catalog: Catalog, link: LinkTable) -> DataFrame:
    """Return `Catalog.links` with the target's `label` and its id as `found_id`, null if missing."""
    targets = catalog.targets(link).withColumn("found_id", F.col("target_id"))
    return lookup_join(catalog.links(link), targets, "target_id", "left")


def credit_columns(catalog: Catalog) -> DataFrame:
    """Return every credit by `film_id`. Person columns are null if the person is missing."""
    return labelled_links(catalog, CREDITS).select(
        "film_id",
        F.col("id").alias("credit_id"),
        "role",
        F.col("found_id").alias("person_id"),
        F.col("label").alias("full_name"),
    )


def genre_columns(catalog: Catalog) -> DataFrame:
    """Return every genre link by `film_id`. Genre columns are null if the genre is missing."""
    return labelled_links(catalog, GENRE_LINKS).select(
        "film_id",
        F.col("id").alias("genre_link_id"),
        F.col("found_id").alias("genre_id"),
        F.col("label").alias("genre_name"),
    )


def flatten_films(catalog: Catalog, *link_views: DataFrame) -> DataFrame:
    """Left join every film to the given link views on `film_id`."""
    return join_child_tables(
        catalog.films("title", "type", "rating"), "film_id", *link_views
    )


def flatten_people(catalog: Catalog) -> DataFrame:
    """Left join every person to their credits. Film columns are null if the film is missing."""
    credits = catalog.person_film_work.select(
        "person_id", F.col("id").alias("credit_id"), "role", "film_work_id"
    )
    films = catalog.films("title", F.col("id").alias("film_work_id"))
    credits_with_films = lookup_join(credits, films, "film_work_id", "left").drop(
        "film_work_id"
    )
    people = catalog.person.select(F.col("id").alias("person_id"), "full_name")
    return join_child_tables(people, "person_id", credits_with_films)
