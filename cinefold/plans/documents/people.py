"""Build person search documents, which list each person's films by role."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from cinefold.functions.paging import page_for_position
from cinefold.operators.joins import lookup_join
from cinefold.operators.merge import latest_per_key
from cinefold.operators.ordering import collect_sorted_list, add_group_row_number

PERSON_FIELDS = ("id", "full_name", "role", "film_ids")

_PERSON_AND_ROLE = ["id", "role"]


def _credits(catalog: Catalog) -> DataFrame:
    return catalog.person_film_work.select(
        F.col("person_id").alias("id"), "role", "film_work_id"
    )


def _with_existing_film(credits: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `film_id`, which is null where the credited film is missing."""
    films = catalog.films(F.col("id").alias("film_work_id"))
    return lookup_join(credits, films, "film_work_id", "left").drop("film_work_id")


def group_films_by_role(catalog: Catalog, by_person: bool = False) -> DataFrame:
    """Collect the sorted, distinct `film_ids` for each credited person `id` and `role`.

    With `by_person`, repartition by `id` first so a later join on `id` avoids another shuffle.
    This is skipped if there are hot keys, as all credits for such a key would go to one task.
    """
    films = _with_existing_film(_credits(catalog), catalog)
    hot_keys = catalog.hot_credits("person_id", "role")
    if by_person and not hot_keys.digests:
        films = films.repartition("id")
    return collect_sorted_list(
        films, _PERSON_AND_ROLE, F.col("film_id"), "film_ids", sized_like=hot_keys
    )


def _join_film_lists(
    people: DataFrame, film_lists: DataFrame, *extra_columns: str
) -> DataFrame:
    joined = people.join(film_lists, "id", "left")
    return joined.select(
        "id",
        "full_name",
        "role",
        coalesce_to_empty_array("film_ids").alias("film_ids"),
        *extra_columns
    )


def build_person_documents(catalog: Catalog, *extra_columns: str) -> DataFrame:
    """Build one unvalidated document per person and role, with the person's `extra_columns`.

    A person without credits gets one document, with a null role.
    """
    return _join_film_lists(
        catalog.person, group_films_by_role(catalog, by_person=True), *extra_columns
    )


def build_indexed_person_documents(catalog: Catalog) -> DataFrame:
    """Build one document per person for an index keyed by id, keeping the role that sorts last."""
    return _join_film_lists(
        catalog.person, latest_per_key(group_films_by_role(catalog), ["id"], ["role"])
    )


def build_person_document_parts(catalog: Catalog, films_per_part: int) -> DataFrame:
    """Build person documents split into numbered parts of at most `films_per_part` films.

    An unsplit document is a single row and must fit in one task. Parts never collect all of a
    person's films, so they also handle skew, such as a placeholder person credited on a large
    share of all films.
    """
    credits = _credits(catalog)
    films = _with_existing_film(credits, catalog).distinct()
    sort_order = [F.asc_nulls_last("film_id")]
    hot_keys = catalog.hot_credits("person_id", "role")
    numbered = add_group_row_number(
        films, _PERSON_AND_ROLE, sort_order, "place", sized_like=hot_keys
    )
    filtered = numbered.filter(F.col("film_id").isNotNull() | (F.col("place") == 1))
    part = page_for_position(F.col("place"), films_per_part).alias("part")
    parts = filtered.groupBy(*_PERSON_AND_ROLE, part).agg(
        collect_sorted_set("film_id").alias("film_ids")
    )

    people = catalog.person.select("id", "full_name")
    uncredited = people.join(credits.select("id").distinct(), "id", "left_anti")
    documents = lookup_join(parts, people, "id").unionByName(
        uncredited, allowMissingColumns=True
    )
    return documents.select(
        "id",
        "full_name",
        "role",
        F.coalesce("part", F.lit(1)).alias("part"),
        coalesce_to_empty_array("film_ids").alias("film_ids"),
    )
