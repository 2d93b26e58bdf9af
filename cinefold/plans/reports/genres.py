"""Per-genre aggregates. Links are skewed by genre, so data is pre-aggregated before shuffling."""

from itertools import compress, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import decade
from cinefold.functions.ratings import valid_rating_or_null
from cinefold.model import CREDITS, GENRE_LINKS
from cinefold.operators.joins import lookup_join, union_all, join_child_tables
from cinefold.operators.ordering import top_k
from cinefold.plans.api.records import ROLE_LISTS, with_role_lists
from cinefold.storage.scratch import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of ratings divided by this value.
_QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches with 2^14 registers use at most 16 kB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def _rated_links(catalog: Catalog) -> DataFrame:
    """Return one row per film and genre, for films with a valid `rating`."""
    rated_films = catalog.films("rating").filter(
        valid_rating_or_null(F.col("rating")).isNotNull()
    )
    return lookup_join(catalog.pairs(GENRE_LINKS), rated_films, "film_id")


def facet_cube(catalog: Catalog) -> DataFrame:
    """Compute film counts and mean ratings for every combination of genre, type and decade.

    A film can have several genres, so rolling up per-genre totals would double-count it. Films
    are pre-aggregated to the finest grain twice, with and without genre, and only those
    aggregates are cubed.
    """
    films = catalog.films(
        "type",
        decade(F.col("creation_date")).alias("decade"),
        valid_rating_or_null(F.col("rating")).alias("rating"),
    )

    def build_cube(df: DataFrame, *genre_cols: str) -> DataFrame:
        pre_aggregated = df.groupBy(*genre_cols, "type", "decade").agg(
            F.count("*").alias("films"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("sum"),
        )
        grouping_sets = [
            [*genre_cols, *compress(("type", "decade"), mask)]
            for mask in product((0, 1), repeat=2)
        ]
        facet_names = (
            F.when(F.grouping(facet) == 0, facet) for facet in ("type", "decade")
        )
        return pre_aggregated.groupingSets(
            grouping_sets, *genre_cols, "type", "decade"
        ).agg(
            F.concat_ws(
                ",", F.lit("genre" if genre_cols else None), *facet_names
            ).alias("grouped_by"),
            F.sum("films").alias("films"),
            F.sum("rated").alias("rated"),
            F.try_divide(F.sum("sum"), F.sum("rated")).alias("mean_rating"),
        )

    film_genres = join_child_tables(films, "film_id", catalog.pairs(GENRE_LINKS))
    return union_all([build_cube(film_genres, "genre_id"), build_cube(films)]).select(
        "grouped_by", "genre_id", "type", "decade", "films", "rated", "mean_rating"
    )


def best_films(catalog: Catalog, top_n: int) -> DataFrame:
    """Return each genre's top-rated films, looking up titles and directors only for those."""
    order = [F.desc("rating"), F.asc("film_id")]
    top_films = materialize(top_k(_rated_links(catalog), ["genre_id"], order, top_n))
    catalog_subset = catalog.around_films(
        top_films.select(F.col("film_id").alias("id")).distinct()
    )
    director_roles = {"directors": ROLE_LISTS["directors"]}
    films = with_role_lists(
        catalog_subset.film_work.select("id", "title"), catalog_subset, director_roles
    )
    genres = catalog.genre.select(
        F.col("id").alias("genre_id"), F.col("name").alias("genre_name")
    )
    enriched = top_films.join(films.withColumnRenamed("id", "film_id"), "film_id").join(
        genres, "genre_id"
    )
    return enriched.select(
        "genre_id", "rank", "genre_name", "film_id", "title", "rating", "directors"
    )


def rating_quantiles(catalog: Catalog) -> DataFrame:
    """Return each genre's count of valid ratings and their approximate `QUANTILES`."""
    estimates = F.percentile_approx(
        "rating", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _rated_links(catalog)
        .groupBy("genre_id")
        .agg(
            F.count("*").alias("rated"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_people_per_genre(catalog: Catalog) -> DataFrame:
    """Estimate the distinct count of `people` per genre and `period` (a decade, or 'all').

    HyperLogLog sketches ignore duplicates and are mergeable, so credits need no deduplication
    and the 'all' estimate comes from the union of the per-decade sketches.
    """
    period = F.coalesce(decade(F.col("creation_date")).cast("string"), F.lit("unknown"))
    films = lookup_join(
        catalog.pairs(GENRE_LINKS), catalog.films(period.alias("period")), "film_id"
    )
    credits = lookup_join(
        catalog.links(CREDITS), catalog.targets(CREDITS), "target_id", "left_semi"
    )
    genre_credits = lookup_join(
        credits.select("film_id", F.xxhash64("target_id").alias("person")),
        films,
        "film_id",
    )
    sketches = genre_credits.groupBy("genre_id", "period").agg(
        F.hll_sketch_agg("person", _SKETCH_BITS).alias("sketch")
    )
    rollup_rows = sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    return rollup_rows.groupBy("genre_id", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people")
    )
