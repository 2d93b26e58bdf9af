"""Director-actor pairs with more than one film in common, computed with a skew-aware join.

Joining a film's directors to its actors is linear as long as one side is small. A film with both
sides large is a heavy key, and its cast is not joined on the film id. A qualifying pair that shares
only heavy films must share at least two, so it is joined on that pair of films instead, and every
such match belongs in the result. The few people with too many heavy films to enumerate the film
pairs fall back to the direct join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.arrays import coalesce_to_empty_array
from cinefold.operators.joins import flag_matches, lookup_join, union_all
from cinefold.plans.documents.movies import named_credits
from cinefold.storage.scratch import materialize

# A film is heavy if its director count and its actor count both exceed this threshold.
LIGHT_SIDE = 8

# Maximum number of heavy films collected into an array per person and role.
MAX_LISTED_FILMS = 32

_ROLES = ("director", "actor")
_PERSON_ROLE_KEY = ["person_id", "role"]


def repeat_partnerships(catalog: Catalog) -> DataFrame:
    """Return director-actor pairs with at least two shared `films`, plus `share` and `latest_date`.

    The result is exact regardless of which films are heavy.
    """
    credits = flag_heavy_credits(catalog)
    pairs = (
        find_candidate_pairs(credits)
        .groupBy("director_id", "actor_id", "directed")
        .agg(
            F.count("film").alias("met"), F.max("film.creation_date").alias("last_met")
        )
    )
    for role in _ROLES:
        heavy_films = (
            _collect_heavy_films(credits)
            .filter(F.col("role") == role)
            .select("person_id", "listed")
        )
        pairs = lookup_join(
            pairs, heavy_films.toDF(f"{role}_id", f"{role}_films"), f"{role}_id", "left"
        )
    shared_heavy = coalesce_to_empty_array(
        F.array_intersect("director_films", "actor_films")
    )
    film_count = F.col("met") + F.size(shared_heavy)
    return pairs.filter(film_count > 1).select(
        "director_id",
        "actor_id",
        film_count.alias("films"),
        (film_count / F.col("directed")).alias("share"),
        F.greatest("last_met", F.array_max(shared_heavy["creation_date"])).alias(
            "latest_date"
        ),
    )


def flag_heavy_credits(catalog: Catalog) -> DataFrame:
    """Return the credits of people with multiple `films` in a role, with a `listed` flag.

    The flag marks a heavy `film`, unless the person has over `MAX_LISTED_FILMS` in that role.
    """
    credits = named_credits(catalog, _ROLES).select("film_id", *_PERSON_ROLE_KEY)
    credits = materialize(
        lookup_join(credits, catalog.films("creation_date"), "film_id").distinct()
    )
    role_counts = (F.count_if(F.col("role") == role) for role in _ROLES)
    cast_sizes = credits.groupBy("film_id").agg(F.least(*role_counts).alias("side"))
    credits = flag_matches(
        credits, cast_sizes.filter(F.col("side") > LIGHT_SIDE), "film_id", "heavy"
    )
    film_counts = credits.groupBy(*_PERSON_ROLE_KEY).agg(
        F.count("*").alias("films"), F.count_if("heavy").alias("heavy_films")
    )
    flagged = lookup_join(
        credits, film_counts.filter(F.col("films") > 1), _PERSON_ROLE_KEY
    ).select(
        *_PERSON_ROLE_KEY,
        "films",
        F.struct("film_id", "creation_date").alias("film"),
        (F.col("heavy") & (F.col("heavy_films") <= MAX_LISTED_FILMS)).alias("listed"),
    )
    return materialize(flagged)


def find_candidate_pairs(credits: DataFrame) -> DataFrame:
    """Return a director-actor row for each shared `film` that is not `listed` on both sides.

    Pairs that have two listed films in common are also returned, with a null `film`.
    """
    by_film = credits.withColumn("place", F.col("film.film_id"))
    join_flags = F.when(F.col("listed"), F.lit([False])).otherwise(F.lit([False, True]))
    direct_pairs = _join_directors_to_actors(
        by_film.withColumn("listed", F.explode(join_flags)),
        by_film,
        ["place", "listed"],
    )

    def pair_with_preceding(film_id: Column, index: Column) -> Column:
        preceding_ids = F.slice("listed.film_id", 1, index)
        return F.transform(preceding_ids, lambda other_id: F.array(other_id, film_id))

    film_pairs = F.explode(
        F.flatten(F.transform("listed.film_id", pair_with_preceding))
    )
    by_film_pair = _collect_heavy_films(credits).select(
        *_PERSON_ROLE_KEY, "films", film_pairs.alias("place")
    )
    return union_all(
        [direct_pairs, _join_directors_to_actors(by_film_pair, by_film_pair, ["place"])]
    )


def _collect_heavy_films(credits: DataFrame) -> DataFrame:
    sorted_films = F.sort_array(F.collect_list("film")).alias("listed")
    return (
        credits.filter("listed").groupBy(*_PERSON_ROLE_KEY, "films").agg(sorted_films)
    )


def _join_directors_to_actors(
    directors: DataFrame, actors: DataFrame, on: list[str]
) -> DataFrame:
    directors = directors.filter(F.col("role") == "director").select(
        *on, F.col("person_id").alias("director_id"), F.col("films").alias("directed")
    )
    actors = actors.filter(F.col("role") == "actor").withColumnRenamed(
        "person_id", "actor_id"
    )
    different_people = F.col("director_id") != F.col("actor_id")
    return lookup_join(actors, directors, on, also=different_people).drop(
        "role", "films", *on
    )
