"""Build and validate the film records returned by the read API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array
from cinefold.functions.credits import sorted_names
from cinefold.functions.ratings import display_rating
from cinefold.functions.text import is_uuid
from cinefold.operators.joins import union_all
from cinefold.operators.rules import with_errors
from cinefold.operators.ordering import collect_sorted_list
from cinefold.plans.documents.movies import (
    named_credits,
    named_genre_links,
    with_credits,
)

# Maps each list of people in a record to the credit roles it includes.
ROLE_LISTS = {
    "actors": ("actor",),
    "directors": ("director",),
    "writers": ("scenarist",),
}
NAME_LISTS = ("genres", *ROLE_LISTS)


def with_role_lists(
    films: DataFrame, catalog: Catalog, role_lists: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Add name arrays with one element per credit, keeping duplicate credits and shared names."""
    all_roles = [role for roles in role_lists.values() for role in roles]
    element = F.struct(F.col("full_name").alias("name"), "role")
    films_with_credits = with_credits(
        films, catalog, all_roles, element, distinct=False
    )
    name_columns = {
        name: sorted_names(F.col("people"), roles) for name, roles in role_lists.items()
    }
    return films_with_credits.withColumns(name_columns).drop("people")


def build_records(
    catalog: Catalog, writer_roles: tuple[str, ...] = ROLE_LISTS["writers"]
) -> DataFrame:
    """Build every film's ten-field record. Name arrays are sorted by code point, nulls last."""
    films = catalog.film_work.select(
        "id",
        "title",
        "description",
        "creation_date",
        display_rating(F.col("rating")).alias("rating"),
        "type",
    )
    link_keys = catalog.genre_film_work.select(F.col("film_work_id").alias("film_id"))
    links_by_film = collect_sorted_list(
        named_genre_links(catalog),
        ["film_id"],
        F.struct("name"),
        "links",
        False,
        link_keys,
    )
    genres = links_by_film.select(
        F.col("film_id").alias("id"), F.array_sort("links.name").alias("genres")
    )
    films = films.join(genres, "id", "left").withColumn(
        "genres", coalesce_to_empty_array("genres")
    )
    return with_role_lists(films, catalog, ROLE_LISTS | {"writers": writer_roles})


def find_record(catalog: Catalog, film_id: str) -> DataFrame:
    """Return one film's record, or no rows if the id is unknown or not a lowercase UUID.

    The id filter is pushed down to the scans of the film table and both link tables.
    """

    def filter_by_film_id(table: str, column: str) -> DataFrame:
        return catalog[table].filter(
            (F.col(column) == film_id) & is_uuid(F.lit(film_id))
        )

    return build_records(
        catalog.with_tables(
            film_work=filter_by_film_id("film_work", "id"),
            person_film_work=filter_by_film_id("person_film_work", "film_work_id"),
            genre_film_work=filter_by_film_id("genre_film_work", "film_work_id"),
        )
    )


def validate_records(catalog: Catalog) -> DataFrame:
    """Return each film's `id` and `errors`, the record fields that violate the response schema.

    An array field is invalid if it would contain a null name. This is checked without building it.
    """
    null_name_links = union_all(
        [
            named_credits(catalog).filter(F.col("full_name").isNull()),
            named_genre_links(catalog).filter(F.col("name").isNull()),
        ]
    )
    null_name_flags = null_name_links.groupBy(F.col("film_id").alias("id")).agg(
        F.some(F.col("genre_id").isNotNull()).alias("genres"),
        *(
            F.some(F.col("role").isin(*roles)).alias(name)
            for name, roles in ROLE_LISTS.items()
        ),
    )
    error_conditions = {
        "id": ~is_uuid(F.col("id"), any_case=True),
        "title": F.col("title").isNull(),
        "type": F.col("type").isNull(),
        "rating": display_rating(F.col("rating")).isNull(),
        **{name: F.col(name) for name in NAME_LISTS},
    }
    return with_errors(
        catalog.film_work.join(null_name_flags, "id", "left"), error_conditions
    ).select("id", "errors")
