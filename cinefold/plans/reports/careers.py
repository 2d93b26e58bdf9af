"""Career summaries per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.ratings import valid_rating_or_null
from cinefold.model import GENRE_LINKS
from cinefold.operators.joins import lookup_join
from cinefold.storage.scratch import materialize

ROLE_COUNTS = {
    "acted": ("actor",),
    "directed": ("director",),
    "wrote": ("writer", "scenarist"),
}


def filmographies(catalog: Catalog) -> DataFrame:
    """Return each person's film counts by role, premiere date range, mean rating and top genre."""
    person_id = F.col("person_id").alias("id")
    film_id = F.col("film_work_id").alias("film_id")
    role_flags = catalog.person_film_work.groupBy(person_id, film_id).agg(
        *(
            F.some(F.col("role").isin(*roles)).alias(name)
            for name, roles in ROLE_COUNTS.items()
        )
    )
    films = catalog.films(
        "creation_date", valid_rating_or_null(F.col("rating")).alias("rating")
    )
    person_films = materialize(lookup_join(role_flags, films, "film_id"))

    totals = person_films.groupBy("id").agg(
        F.count("*").alias("films"),
        *(F.count_if(name).alias(name) for name in ROLE_COUNTS),
        F.min("creation_date").alias("first_date"),
        F.max("creation_date").alias("last_date"),
        F.avg("rating").alias("mean_rating"),
    )
    genre_counts = (
        lookup_join(person_films, catalog.pairs(GENRE_LINKS), "film_id")
        .groupBy("id", "genre_id")
        .count()
    )
    most_common_genre = F.min(F.struct(-F.col("count"), "genre_id"))["genre_id"]
    main_genres = genre_counts.groupBy("id").agg(
        most_common_genre.alias("main_genre_id")
    )
    people = catalog.person.select("id", "full_name")
    summaries = people.join(totals, "id", "left").join(main_genres, "id", "left")
    return summaries.fillna(0, ["films", *ROLE_COUNTS])
