"""Standalone jobs for the intermediate steps of an API response. These jobs write no output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.json_values import to_json_object
from cinefold.functions.ratings import display_rating
from cinefold.job import job
from cinefold.model import LINK_TABLES, ROLES
from cinefold.operators.joins import lookup_join, union_all
from cinefold.plans.api.pages import PAGE_SIZE, build_page_directory, paginate_ids
from cinefold.plans.api.records import NAME_LISTS, build_records
from cinefold.plans.api.requests import requested_ids
from cinefold.plans.documents.movies import named_credits
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.scratch import materialize


@job
def requested_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film row for every id in the request log, skipping malformed and unknown ids."""
    film_ids = requested_ids(read_table(spark, data_dir, "api_requests"))
    return read_table(spark, data_dir, "film_work").join(film_ids, "id", "left_semi")


@job
def requested_film_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the people and genres of only the requested films, in one pass."""
    film_ids = materialize(requested_films(spark, data_dir).select("id"))
    catalog = read_catalog(spark, data_dir).for_films(film_ids)
    relations = union_all(
        lookup_join(catalog.links(link), catalog.targets(link), "target_id")
        for link in LINK_TABLES
    )
    return relations.select("link_table", "id", "film_id", "target_id", "label", "role")


@job
def credits_in_roles(
    spark: SparkSession, data_dir: str, roles: tuple[str, ...] = ROLES
) -> DataFrame:
    """List the people credited in any of the given roles on each film."""
    return named_credits(read_catalog(spark, data_dir), roles)


@job
def film_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every film's genre, actor, director and writer names, one element per link."""
    return build_records(read_catalog(spark, data_dir)).select("id", *NAME_LISTS)


@job
def published_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every film's stored rating and the rating published by the API."""
    films = read_table(spark, data_dir, "film_work")
    return films.select(
        "id", "rating", display_rating(F.col("rating")).alias("published")
    )


@job
def film_page_numbers(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return every film's list position and page number."""
    return paginate_ids(read_table(spark, data_dir, "film_work"), page_size)[0]


@job
def page_envelopes(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List every page with its pagination metadata and id range."""
    return build_page_directory(read_table(spark, data_dir, "film_work"), page_size)[0]


@job
def record_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every film's record as a JSON response body."""
    records = build_records(read_catalog(spark, data_dir))
    return records.select(
        "id", to_json_object(records.columns, number="rating").alias("body")
    )
