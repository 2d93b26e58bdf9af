"""Admin jobs that run an ad hoc search or list view, or all saved ones by default."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.job import job
from cinefold.operators.joins import union_all
from cinefold.plans.admin.browse import (
    ListRequest,
    filter_catalog_to_film,
    requests_to_views,
)
from cinefold.plans.admin.filters import count_films_by_filter, name_choices
from cinefold.plans.admin.inlines import inline_links
from cinefold.plans.admin.lists import (
    FILM_LIST,
    GENRE_LIST,
    NAME_LISTINGS,
    PERSON_LIST,
    Listing,
    get_requested_pages,
)
from cinefold.snapshot import TODAY
from cinefold.sources.tables import read_catalog, read_table


def _resolve_views(
    spark: SparkSession,
    data_dir: str,
    listings: Sequence[Listing],
    today: date = TODAY,
    **options
) -> DataFrame:
    """Build one view per listing from `options`, or read the saved views if no option is set."""
    if all(value is None for value in options.values()):
        return read_table(spark, data_dir, "admin_searches")
    return requests_to_views(
        spark,
        [
            ListRequest(listing.entity, asked_on=today, **options)
            for listing in listings
        ],
    )


def _search_listing(
    spark: SparkSession, data_dir: str, listing: Listing, q: str | None
) -> DataFrame:
    searches = _resolve_views(spark, data_dir, [listing], q=q).filter(
        F.col("q").isNotNull()
    )
    return listing.search(read_catalog(spark, data_dir), searches)


@job
def search_films(spark: SparkSession, data_dir: str, q: str | None = None) -> DataFrame:
    """Search films by title, description or ID for `q`, or run all saved searches."""
    return _search_listing(spark, data_dir, FILM_LIST, q).select(
        "search_id", "id", "title"
    )


@job
def search_people(
    spark: SparkSession, data_dir: str, q: str | None = None
) -> DataFrame:
    """Search people by name or ID for `q`, or run all saved searches."""
    return _search_listing(spark, data_dir, PERSON_LIST, q)


@job
def search_genres(
    spark: SparkSession, data_dir: str, q: str | None = None
) -> DataFrame:
    """Search genres by description or ID for `q`, or run all saved searches."""
    return _search_listing(spark, data_dir, GENRE_LIST, q)


@job
def search_people_and_genres(
    spark: SparkSession, data_dir: str, q: str | None = None
) -> DataFrame:
    """Search both people and genres for `q`, or run all saved searches."""
    return union_all(
        _search_listing(spark, data_dir, listing, q).select(
            "search_id", F.lit(listing.entity).alias("entity"), "id", "name"
        )
        for listing in NAME_LISTINGS
    )


@job
def admin_film_list(
    spark: SparkSession,
    data_dir: str,
    q: str | None = None,
    type_filter: str | None = None,
    date_filter: str | None = None,
    sort_key: str | None = None,
    page: int | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Search, filter, sort and paginate the film list.

    `date_filter` is today, past_7_days, this_month or this_year. `sort_key` is title, type,
    creation_date or rating, prefixed with `-` for descending order. With no options, all saved
    views are processed.
    """
    options = {"q": q, "type_filter": type_filter, "date_filter": date_filter}
    views = _resolve_views(
        spark, data_dir, [FILM_LIST], today, sort_key=sort_key, page=page, **options
    )
    return get_requested_pages(read_catalog(spark, data_dir), views, FILM_LIST).drop(
        "entity"
    )


@job
def admin_name_lists(
    spark: SparkSession,
    data_dir: str,
    q: str | None = None,
    name_filter: str | None = None,
    sort_key: str | None = None,
    page: int | None = None,
) -> DataFrame:
    """Search, filter, sort and paginate the person and genre lists.

    `sort_key` is name or -name. With no options, all saved views are processed.
    """
    options = {"q": q, "name_filter": name_filter, "sort_key": sort_key, "page": page}
    views = _resolve_views(spark, data_dir, NAME_LISTINGS, **options)
    return get_requested_pages(read_catalog(spark, data_dir), views, *NAME_LISTINGS)


@job
def film_filter_counts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the films matching each combination of the type and date filters."""
    return count_films_by_filter(read_table(spark, data_dir, "film_work"), today)


@job
def name_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the person and genre names offered as filter choices, in order and with their counts."""
    return name_choices(read_catalog(spark, data_dir))


@job
def film_inline_links(
    spark: SparkSession, data_dir: str, film_id: str | None = None
) -> DataFrame:
    """List the credit and genre rows shown on the edit page, for one film or for all films."""
    catalog = read_catalog(spark, data_dir)
    return inline_links(
        catalog if film_id is None else filter_catalog_to_film(catalog, film_id)
    )
