"""Audits for index drift and for changes that a watermark-based sync misses."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array
from cinefold.functions.dates import is_after, period_index
from cinefold.functions.json_values import json_type, parse_json_object
from cinefold.model import CREDITS, GENRE_LINKS, LINK_TABLES, LinkTable
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import add_preceding_max
from cinefold.operators.rules import filter_valid_rows
from cinefold.plans.documents.collections import MOVIES, PEOPLE
from cinefold.plans.sync.feeds import changed_since, find_stale_films
from cinefold.plans.sync.state import uniform_watermarks
from cinefold.storage.scratch import materialize


def _json_differs(stored: Column, expected: Column) -> Column:
    """Check whether two JSON values differ.

    Variants serialize with sorted keys and consistent escaping, so their text can be compared.
    """
    stored_text, expected_text = (
        F.coalesce(F.to_json(v), F.lit("null")) for v in (stored, expected)
    )
    both_numeric = (json_type(stored) == "number") & (json_type(expected) == "number")
    same_number = both_numeric & (
        stored.try_cast("double") == expected.try_cast("double")
    )
    return (stored_text != expected_text) & ~same_number


def detect_index_drift(catalog: Catalog, documents: DataFrame) -> DataFrame:
    """Return the `state` and outdated `fields` of each stored or expected movie document.

    Only bodies whose text differs from the expected text are parsed.
    """
    stored = documents.filter(F.col("index_name") == MOVIES.name)
    stored = stored.select(
        "doc_id", F.col("body").alias("stored"), F.lit(True).alias("is_stored")
    )
    expected = filter_valid_rows(MOVIES.entries(catalog)).select(
        "doc_id", F.col("body").alias("expected")
    )
    text_differs = F.col("stored") != F.col("expected")
    joined = stored.join(expected, "doc_id", "full").withColumns(
        {
            "has": F.when(text_differs, parse_json_object(F.col("stored"))),
            "wants": F.when(text_differs, parse_json_object(F.col("expected"))),
        }
    )
    changed_fields = F.filter(
        F.lit(sorted(MOVIES.body_keys)),
        lambda key: _json_differs(F.col("has")[key], F.col("wants")[key]),
    )
    compared = joined.withColumn(
        "fields",
        coalesce_to_empty_array(F.when(F.col("has").isNotNull(), changed_fields)),
    )
    state = (
        F.when(F.col("is_stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "left_over")
        .when(~text_differs, "current")
        .when(F.col("has").isNull(), "unreadable")
        .when(F.size("fields") > 0, "outdated")
        .otherwise("current")
    )
    return compared.select(F.col("doc_id").alias("id"), state.alias("state"), "fields")


def unsynced_links(catalog: Catalog, watermark: datetime) -> DataFrame:
    """Find documents that gained a link after the watermark but appear in no change feed."""

    def get_new_links(link: LinkTable) -> DataFrame:
        links = catalog.links(link).filter(is_after(F.col("created"), watermark))
        return lookup_join(links, catalog.targets(link), "target_id", "left_semi")

    new_links = lookup_join(
        union_all(map(get_new_links, LINK_TABLES)),
        catalog.films(),
        "film_id",
        "left_semi",
    )
    new_credits = new_links.filter(F.col("link_table") == CREDITS.name)

    def find_unsynced(
        index_name: str, links: DataFrame, id_col: str, synced: DataFrame
    ) -> DataFrame:
        link_counts = links.groupBy(F.col(id_col).alias("id")).agg(
            F.count("*").alias("new_links"), F.max("created").alias("latest_link")
        )
        return link_counts.join(synced, "id", "left_anti").select(
            F.lit(index_name).alias("index_name"),
            F.col("id").alias("doc_id"),
            "new_links",
            "latest_link",
        )

    films = find_unsynced(
        MOVIES.name,
        new_links,
        "film_id",
        find_stale_films(catalog, uniform_watermarks(watermark)),
    )
    people = find_unsynced(
        PEOPLE.name, new_credits, "target_id", changed_since(catalog.person, watermark)
    )
    return films.unionByName(people)


def find_late_edits(
    logs: Mapping[str, DataFrame], poll_interval: timedelta
) -> DataFrame:
    """Find edits committed only after a polling sync's watermark has reached their timestamp.

    The watermark at each poll is the latest timestamp visible to any earlier poll.
    """
    poll_index = period_index(F.col("committed_at"), poll_interval).alias("poll")
    edits = union_all(
        log.select(F.lit(name).alias("source"), "edit_id", "edited_at", poll_index)
        for name, log in logs.items()
    )
    polls = edits.groupBy("poll").agg(F.unix_micros(F.max("edited_at")).alias("newest"))
    running_max = add_preceding_max(polls, ["poll"], "newest", "reached")
    watermarks = running_max.select(
        "poll", F.timestamp_micros("reached").alias("watermark")
    )
    late_edits = lookup_join(
        edits, watermarks, "poll", also=F.col("edited_at") <= F.col("watermark")
    )
    lag_micros = F.unix_micros("watermark") - F.unix_micros("edited_at")
    return late_edits.drop("poll").distinct().withColumn("behind_micros", lag_micros)


def rebuilds_per_name_edit(catalog: Catalog, name_edits: DataFrame) -> DataFrame:
    """Count the `edits` and linked `films` of each edited person or genre.

    `only_cause` counts the films that are linked to no other edited entity.
    """
    entity_key = ["entity", "entity_id"]
    edited = name_edits.filter(F.col("entity").isin(CREDITS.target, GENRE_LINKS.target))
    edited = edited.groupBy(*entity_key).agg(F.count_distinct("edit_id").alias("edits"))
    links = union_all(
        catalog.links(link).select(
            F.lit(link.target).alias("entity"),
            F.col("target_id").alias("entity_id"),
            "film_id",
        )
        for link in LINK_TABLES
    )
    affected_links = lookup_join(
        lookup_join(links, edited, entity_key, "left_semi"),
        catalog.films(),
        "film_id",
        "left_semi",
    )
    affected_links = materialize(affected_links.distinct())

    film_counts = affected_links.groupBy(*entity_key).agg(F.count("*").alias("films"))
    causes_per_film = affected_links.groupBy("film_id").agg(
        F.count("*").alias("n"), F.min(F.struct(*entity_key)).alias("cause")
    )
    sole_causes = causes_per_film.filter(F.col("n") == 1).select("cause.*")
    sole_causes = sole_causes.groupBy(*entity_key).agg(F.count("*").alias("only_cause"))
    return (
        edited.join(film_counts, entity_key, "left")
        .join(sole_causes, entity_key, "left")
        .fillna(0)
    )
