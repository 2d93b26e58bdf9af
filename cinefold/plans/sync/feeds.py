"""Change feeds: rows modified after a watermark, and the films they affect."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import timestamp_literal, is_after
from cinefold.functions.paging import page_for_position
from cinefold.model import CREDITS, ENTITY_TABLES, GENRE_LINKS, LABEL_COLUMNS, LinkTable
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import add_global_row_number
from cinefold.operators.sieve import bloom_filter_rows
from cinefold.operators.skew import fits_broadcast
from cinefold.plans.documents.movies import build_movie_documents
from cinefold.plans.sync.state import Watermarks
from cinefold.storage.scratch import materialize


def changed_since(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the rows modified strictly after the watermark, or all rows if it is None."""
    return df.filter(is_after(F.col("modified"), watermark))


def union_entities(catalog: Catalog) -> DataFrame:
    """Union films, people and genres, with the table name as `source` and the name as `label`."""
    return union_all(
        catalog[table]
        .withColumnRenamed(label_col, "label")
        .withColumn("source", F.lit(table))
        for table, label_col in LABEL_COLUMNS.items()
    )


def links_to_changed(
    catalog: Catalog, link: LinkTable, watermark: datetime | None
) -> DataFrame:
    """Return film `id`, `target_id` and `modified` for each link to a changed person or genre."""
    changed = changed_since(catalog[link.target], watermark)
    changed = changed.select(F.col("id").alias("target_id"), "modified")
    links = catalog.links(link).select(F.col("film_id").alias("id"), "target_id")
    if watermark is not None and not fits_broadcast(changed):
        links = bloom_filter_rows(links, changed.select("target_id"))
    return lookup_join(links, changed, "target_id")


def find_stale_films(catalog: Catalog, watermarks: Watermarks) -> DataFrame:
    """Return each existing film with a stale document, with reason flags and latest `modified`.

    The three feeds are unioned and deduplicated by id, so each document is built once regardless
    of how many changes affect it.
    """
    feeds = {
        "by_film": changed_since(catalog.film_work, watermarks["film_work"]),
        "by_person": links_to_changed(catalog, CREDITS, watermarks["person"]),
        "by_genre": links_to_changed(catalog, GENRE_LINKS, watermarks["genre"]),
    }
    changes = union_all(
        df.select("id", "modified", F.lit(name).alias("reason"))
        for name, df in feeds.items()
    )
    films = changes.groupBy("id").agg(
        *(F.some(F.col("reason") == name).alias(name) for name in feeds),
        F.max("modified").alias("modified"),
    )
    return films.join(catalog.film_work, "id", "left_semi")


def build_affected_documents(
    catalog: Catalog,
    link: LinkTable,
    watermark: datetime | None,
    changed_members_only: bool = False,
) -> DataFrame:
    """Build the documents of films linked to a changed person or genre.

    `modified` is the time of the latest change and `changed` counts the changed entities.
    Documents are complete by default, because the index replaces whole documents. With
    `changed_members_only`, they list only the changed people or genres. That suits a change
    report, but indexing such documents would drop the unchanged members.
    """
    links_by_film = links_to_changed(catalog, link, watermark).groupBy("id")
    affected_films = materialize(
        links_by_film.agg(
            F.max("modified").alias("modified"),
            F.count_distinct("target_id").alias("changed"),
        )
    )
    catalog_subset = catalog.around_films(affected_films)
    if changed_members_only:
        catalog_subset = catalog_subset.with_tables(
            **{link.target: changed_since(catalog[link.target], watermark)}
        )
    return build_movie_documents(catalog_subset).join(affected_films, "id")


def feed_order() -> list[Column]:
    """Return the feed sort order: `modified` ascending with nulls last, then `id`."""
    return [F.asc_nulls_last("modified"), F.asc("id")]


def feed_batches(films: DataFrame, watermark: datetime, batch_size: int) -> DataFrame:
    """Assign each film a `position` and `batch` in the 'full' and 'incremental' feeds.

    The incremental feed is a contiguous range of the full feed, so one sort serves both.
    """
    full_feed, _ = add_global_row_number(films.select("id", "modified"), feed_order())
    synced_count = (
        films.filter(F.col("modified") <= timestamp_literal(watermark))
        .select(F.count("*"))
        .scalar()
    )
    incremental_feed = changed_since(full_feed, watermark).withColumn(
        "position", F.col("position") - synced_count
    )
    feeds = union_all(
        df.select(F.lit(name).alias("feed"), "id", "modified", "position")
        for name, df in {"full": full_feed, "incremental": incremental_feed}.items()
    )
    return feeds.withColumn("batch", page_for_position(F.col("position"), batch_size))


def summarize_backlog(catalog: Catalog, watermark: datetime) -> DataFrame:
    """Return row counts relative to the watermark, and the next watermark, per table and 'all'."""
    modified = F.col("modified")
    current_watermark = timestamp_literal(watermark)
    counts = {
        "total": F.count("*"),
        "changed": F.count_if(modified > current_watermark),
        "on_watermark": F.count_if(modified == current_watermark),
        "unstamped": F.count_if(modified.isNull()),
    }
    table_stats = union_all(
        catalog[table].select(
            F.lit(table).alias("table"),
            *(count.alias(name) for name, count in counts.items()),
            F.max(modified).alias("newest"),
        )
        for table in ENTITY_TABLES
    )
    rollup_rows = table_stats.withColumn(
        "source", F.explode(F.array("table", F.lit("all")))
    )
    return rollup_rows.groupBy("source").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.greatest(F.max("newest"), current_watermark).alias("watermark"),
    )
