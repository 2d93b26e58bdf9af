"""Pagination of the film list, sorted by ascending id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.paging import (
    pagination_metadata,
    page_count,
    page_for_position,
    resolve_page,
)
from cinefold.operators.ordering import add_global_row_number
from cinefold.plans.api.records import build_records
from cinefold.storage.scratch import materialize

PAGE_SIZE = 50

# Use top-k only for pages that end within this many rows, since it collects them all in one task.
_TOP_K_REACH = 1000


def paginate_ids(films: DataFrame, page_size: int = PAGE_SIZE) -> tuple[DataFrame, int]:
    """Return each film `id` with its `position` and `page`, and the film count. Sorts ids only."""
    numbered, count = add_global_row_number(films.select("id"), ["id"])
    return (
        numbered.withColumn("page", page_for_position(F.col("position"), page_size)),
        count,
    )


def _aggregate_pages(
    rows: DataFrame, count: int, page_size: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate rows by `page` and prepend pagination metadata. An empty list yields one page."""
    if count:
        pages = rows.groupBy("page").agg(*agg_exprs)
    else:
        pages = rows.agg(F.lit(1).cast("long").alias("page"), *agg_exprs)
    metadata_columns = (
        value.alias(name)
        for name, value in pagination_metadata(F.col("page"), count, page_size).items()
    )
    return pages.select("page", *metadata_columns, *pages.columns[1:])


def _collect_results(records: DataFrame) -> Column:
    return F.sort_array(F.collect_list(F.struct(*records.columns))).alias("results")


def build_page_directory(
    films: DataFrame, page_size: int = PAGE_SIZE
) -> tuple[DataFrame, int]:
    """Return each page's metadata, `films` count, `first_id` and `last_id`, and the page count."""
    ids, count = paginate_ids(films, page_size)
    agg_exprs = (
        F.count("*").cast("int").alias("films"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return _aggregate_pages(ids, count, page_size, *agg_exprs), page_count(
        count, page_size
    )


def build_all_pages(catalog: Catalog, page_size: int = PAGE_SIZE) -> DataFrame:
    """Build every page, with its pagination metadata and its records in `results`."""
    ids, count = paginate_ids(catalog.film_work, page_size)
    records = build_records(catalog)
    return _aggregate_pages(
        records.join(ids, "id"), count, page_size, _collect_results(records)
    )


def build_page(
    catalog: Catalog, page: str | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the row of `build_all_pages` selected by `page`, or no rows if it is not found.

    The page's ids are resolved first, so only their records are built.
    """
    films = catalog.film_work
    count = films.count()
    page_expr = resolve_page(F.lit(page).cast("string"), page_count(count, page_size))
    page_number = (
        films.sparkSession.range(1, numPartitions=1).select(page_expr).first()[0]
    )
    if page_number is None:
        ids = films.limit(0)
    elif page_number * page_size <= _TOP_K_REACH:
        ids = (
            films.select("id")
            .orderBy("id")
            .offset((page_number - 1) * page_size)
            .limit(page_size)
        )
    else:
        ids = paginate_ids(films, page_size)[0].filter(F.col("page") == page_number)
    records = build_records(catalog.around_films(materialize(ids.select("id"))))
    page_records = records.withColumn("page", F.lit(page_number).cast("long"))
    return _aggregate_pages(
        page_records, count, page_size, _collect_results(records)
    ).filter(F.lit(page_number is not None))
