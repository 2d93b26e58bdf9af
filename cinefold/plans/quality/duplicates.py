"""Duplicate detection for films and people, and merging of duplicate people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.text import normalize_name
from cinefold.model import CREDITS
from cinefold.operators.graph import connected_components
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.similarity import find_one_edit_pairs
from cinefold.plans.quality.repair import oldest_first_order
from cinefold.storage.scratch import materialize

# Shorter names are too often within one edit of an unrelated name.
MIN_NAME_CHARS = 6


def find_duplicate_films(catalog: Catalog) -> DataFrame:
    """Find films with the same normalized title, year and type.

    `keep_id` is the film with the most credited people in each duplicate group.
    """
    dedup_key = ["clean_title", "year", "type"]
    films = catalog.film_work.select(
        "id",
        normalize_name(F.col("title")).alias("clean_title"),
        F.year("creation_date").alias("year"),
        "type",
    ).filter((F.col("clean_title") != "") & F.col("year").isNotNull())
    duplicate_groups = (
        films.groupBy(*dedup_key)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicates = materialize(lookup_join(films, duplicate_groups, dedup_key))

    credits_by_film = catalog.for_films(duplicates).person_film_work.groupBy(
        F.col("film_work_id").alias("id")
    )
    people_counts = credits_by_film.agg(F.count_distinct("person_id").alias("people"))
    candidates = duplicates.join(people_counts, "id", "left").fillna({"people": 0})
    survivors = candidates.groupBy(*dedup_key).agg(
        F.min(F.struct(-F.col("people"), "id"))["id"].alias("keep_id")
    )
    return lookup_join(candidates, survivors, dedup_key).drop("type")


def _with_normalized_names(people: DataFrame) -> DataFrame:
    normalized = people.select(
        F.col("id").alias("person_id"), normalize_name(F.col("full_name")).alias("name")
    )
    return normalized.filter(F.length("name") >= MIN_NAME_CHARS)


def _typo_pairs(df: DataFrame) -> DataFrame:
    """Return pairs of `name` values that are one edit apart, with the row count of each."""
    return find_one_edit_pairs(
        materialize(df.groupBy("name").agg(F.count("*").alias("rows"))), "name"
    )


def find_similar_names(people: DataFrame) -> DataFrame:
    """Find all pairs of normalized names one edit apart, with the number of people per name."""
    return _typo_pairs(_with_normalized_names(people)).select(
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.rows").alias("people_a"),
        F.col("b.rows").alias("people_b"),
    )


def find_duplicate_person_pairs(catalog: Catalog) -> DataFrame:
    """Return edges (`a`, `b`) connecting people who share a film and an equal or similar name.

    Avoids a pairwise comparison of each cast. People with the same name on a film are linked to
    one representative. Representatives are then linked if their names are one edit apart, with
    the lookup starting from the less frequent name.
    """
    credits = catalog.person_film_work.select(
        F.col("film_work_id").alias("film_id"), "person_id"
    )
    credits = lookup_join(credits, catalog.films(), "film_id", "left_semi")
    credits = materialize(
        lookup_join(credits, _with_normalized_names(catalog.person), "person_id")
    )
    match_key = ["film_id", "name"]
    representative_id = F.min("person_id")
    has_namesakes = (representative_id != F.max("person_id")).alias("has_namesakes")
    representatives = materialize(
        credits.groupBy(*match_key).agg(representative_id.alias("a"), has_namesakes)
    )
    exact_matches = lookup_join(
        credits, representatives.filter("has_namesakes"), match_key
    )

    frequency_keys = F.struct("a.rows", "a.name"), F.struct("b.rows", "b.name")
    typo_pairs = _typo_pairs(representatives).select(
        F.least(*frequency_keys)["name"].alias("name"),
        F.greatest(*frequency_keys)["name"].alias("other"),
    )
    candidates = lookup_join(representatives, typo_pairs, "name").select(
        "film_id", F.col("other").alias("name"), "a"
    )
    fuzzy_matches = candidates.join(
        representatives.select(*match_key, F.col("a").alias("person_id")), match_key
    )
    return union_all([exact_matches, fuzzy_matches]).select(
        "a", F.col("person_id").alias("b")
    )


def build_person_merge_map(catalog: Catalog) -> DataFrame:
    """Map each person `id` in a duplicate group to the group's oldest record and its size."""
    members = connected_components(
        find_duplicate_person_pairs(catalog)
    ).withColumnRenamed("node", "id")
    survivors = (
        members.join(catalog.person, "id")
        .groupBy("component")
        .agg(
            F.min_by("id", oldest_first_order()).alias("survivor_id"),
            F.min_by("full_name", oldest_first_order()).alias("survivor_name"),
            F.count("*").alias("group_size"),
        )
    )
    return materialize(lookup_join(members, survivors, "component").drop("component"))


def apply_person_merges(catalog: Catalog, merge_map: DataFrame) -> dict[str, DataFrame]:
    """Return the surviving people, deduplicated credits, and films with reassigned credits."""
    merged_people = merge_map.filter(F.col("id") != F.col("survivor_id"))
    id_mapping = merged_people.select(F.col("id").alias("person_id"), "survivor_id")
    credits = lookup_join(catalog.person_film_work, id_mapping, "person_id", "left")
    resolved_id = F.coalesce("survivor_id", "person_id").alias("person_id")
    deduplicated = credits.groupBy("film_work_id", resolved_id, "role").agg(
        F.min(oldest_first_order()).alias("oldest")
    )
    reassigned = credits.filter(F.col("survivor_id").isNotNull())
    return {
        "person": catalog.person.join(merged_people, "id", "left_anti"),
        CREDITS.name: deduplicated.select(
            "oldest.id", "film_work_id", "person_id", "role", "oldest.created"
        ),
        "touched_films": reassigned.select(
            F.col("film_work_id").alias("id")
        ).distinct(),
    }
