"""Build one nested search document per film.

Credits and genres are each aggregated to one row per film before being joined to the films. Joining
all five tables first would fan out to credits times genres, repeating the description on every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from cinefold.functions.credits import (
    credit_struct,
    last_director_name,
    distinct_people_in_roles,
)
from cinefold.operators.joins import lookup_join
from cinefold.operators.ordering import collect_sorted_list

MOVIE_FIELDS = (
    "id",
    "title",
    "description",
    "imdb_rating",
    "genre",
    "director",
    "actors",
    "actors_names",
    "writers",
    "writers_names",
)

# The search index uses the role 'writer', whereas the admin forms use 'scenarist'.
INDEXED_WRITER_ROLES = ("writer",)


def named_credits(catalog: Catalog, roles: Sequence[str] | None = None) -> DataFrame:
    """Return `film_id`, `person_id`, `role` and `full_name` for each credit whose person exists."""
    credits = catalog.person_film_work.select(
        F.col("id").alias("credit_id"),
        F.col("film_work_id").alias("film_id"),
        "person_id",
        "role",
    )
    if roles is not None:
        credits = credits.filter(F.col("role").isin(*roles))
    people = catalog.person.select(F.col("id").alias("person_id"), "full_name")
    return lookup_join(credits, people, "person_id")


def named_genre_links(catalog: Catalog) -> DataFrame:
    """Return `film_id`, `genre_id` and `name` for each genre link whose genre exists."""
    links = catalog.genre_film_work.select(
        F.col("film_work_id").alias("film_id"), "genre_id"
    )
    return lookup_join(
        links, catalog.genre.select(F.col("id").alias("genre_id"), "name"), "genre_id"
    )


def with_credits(
    films: DataFrame,
    catalog: Catalog,
    roles: Sequence[str] | None,
    element: Column,
    distinct: bool,
) -> DataFrame:
    """Add `people`, an ascending array with an `element` for each film credit in `roles`."""
    credits = named_credits(catalog, roles)
    hot_keys = catalog.hot_credits("film_work_id")
    credits_by_film = collect_sorted_list(
        credits, ["film_id"], element, "people", distinct, sized_like=hot_keys
    )
    joined = films.join(
        credits_by_film.withColumnRenamed("film_id", "id"), "id", "left"
    )
    return joined.withColumn("people", coalesce_to_empty_array("people"))


def with_people(
    films: DataFrame, catalog: Catalog, roles: Sequence[str] | None = None
) -> DataFrame:
    """Add `people`, each film's distinct `{id, name, role}` credits, ordered by person id."""
    return with_credits(films, catalog, roles, credit_struct(), distinct=True)


def with_genre_names(
    films: DataFrame, catalog: Catalog, keep_null: bool = False
) -> DataFrame:
    """Add `genre`, each film's distinct genre names in ascending order.

    With `keep_null`, a null genre name adds a trailing null and a film without genres gets
    `[null]`, matching indexes that were populated by an outer join.
    """
    links_by_film = named_genre_links(catalog).groupBy(F.col("film_id").alias("id"))
    genre_names = links_by_film.agg(
        collect_sorted_set("name").alias("genre"),
        F.every(F.isnotnull("name")).alias("named"),
    )
    genre = coalesce_to_empty_array("genre")
    if keep_null:
        genre = F.when(F.col("named"), genre).otherwise(
            F.concat(genre, F.array(F.lit(None)))
        )
    return (
        films.join(genre_names, "id", "left").withColumn("genre", genre).drop("named")
    )


def build_movie_documents(
    catalog: Catalog,
    writer_roles: Sequence[str] = INDEXED_WRITER_ROLES,
    keep_null_genre: bool = False,
) -> DataFrame:
    """Build a document with `MOVIE_FIELDS` for every film, without validating it.

    If a film has several directors, the one with the greatest id is used. Credits in roles that
    the document does not use are filtered out before the shuffle.
    """
    films = catalog.film_work.select(
        "id", "title", "description", F.col("rating").alias("imdb_rating")
    )
    films = with_people(films, catalog, ["actor", "director", *writer_roles])
    films = with_genre_names(films, catalog, keep_null_genre)
    people = F.col("people")
    films_with_roles = films.withColumns(
        {
            "director": last_director_name(people),
            "actors": distinct_people_in_roles(people, ["actor"]),
            "writers": distinct_people_in_roles(people, writer_roles),
        }
    )
    name_columns = {
        "actors_names": F.col("actors.name"),
        "writers_names": F.col("writers.name"),
    }
    return films_with_roles.withColumns(name_columns).select(*MOVIE_FIELDS)
