"""Film recommendations based on the people credited on the films a client has viewed.

This is an item-based nearest-neighbour model. Each film's cast is aggregated into a fixed-width
vector of its highest-weighted neighbours, where a person contributes to each of their films in
proportion to that film's share of their viewers. A client's score for a film is aggregated from the
vectors of all films they viewed. The cost is therefore linear in credits and views, and a large
cast is never joined to a large audience. Film and person ids are encoded as order-preserving
integers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.operators.joins import lookup_join
from cinefold.operators.numbering import IdEncoder
from cinefold.operators.ordering import add_global_row_number, top_k
from cinefold.storage.scratch import materialize

NEIGHBOURS = 20

# A film's baseline score is its share of all viewers times this, regardless of client history.
_POPULARITY_WEIGHT = 32.0

# Shares are summed as fixed-point integers so that ties do not depend on row order.
_SHARE_SCALE = 10**9


def _popularity_order() -> list[Column | str]:
    return [F.desc("appeal"), "film_id"]


def _with_popularity(films: DataFrame, views: DataFrame) -> DataFrame:
    """Return each `film_id` with its popularity (`appeal`), the viewer count plus one."""
    films = films.join(views.groupBy("film_id").count(), "film_id", "left")
    return films.select("film_id", (F.coalesce("count", F.lit(0)) + 1).alias("appeal"))


def _encode_credits(catalog: Catalog, film_encoder: IdEncoder) -> DataFrame:
    """Return distinct encoded (`film_id`, `person_id`) pairs, excluding orphan credits."""
    credits = catalog.person_film_work.select(
        F.col("film_work_id").alias("film_id"), "person_id"
    )
    person_encoder = IdEncoder(catalog.person.select("id"))
    return person_encoder.encode(
        film_encoder.encode(credits, "film_id"), "person_id"
    ).distinct()


def _build_neighbour_vectors(
    casts: DataFrame, films: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return up to `num_neighbours` rows of `neighbour` and `weight` for each viewed `film_id`."""
    credits = materialize(lookup_join(casts, films, "film_id"))
    totals = credits.groupBy("person_id").agg(F.sum("appeal").alias("total"))
    top_films = top_k(credits, ["person_id"], _popularity_order(), num_neighbours + 1)
    shares = lookup_join(top_films, totals, "person_id").select(
        "person_id",
        F.col("film_id").alias("neighbour"),
        F.expr(f"appeal * {_SHARE_SCALE} div total").alias("share"),
    )
    candidates = lookup_join(credits.filter(F.col("appeal") > 1), shares, "person_id")
    weights = (
        candidates.filter(F.col("neighbour") != F.col("film_id"))
        .groupBy("film_id", "neighbour")
        .agg(F.sum("share").alias("weight"))
    )
    return top_k(
        weights, ["film_id"], [F.desc("weight"), "neighbour"], num_neighbours
    ).drop("rank")


def _popular_candidates(films: DataFrame, view_counts: DataFrame, k: int) -> DataFrame:
    """Return the n + `k` most popular films for a client with n views, enough for `k` unseen."""
    ranked_films, _ = add_global_row_number(films, _popularity_order(), "place")
    total_popularity = films.select(F.sum("appeal")).first()[0] or 1
    ranks = F.explode(F.sequence(F.lit(1), F.col("seen") + k)).alias("place")
    return lookup_join(
        view_counts.select("client_id", ranks), ranked_films, "place"
    ).select(
        "client_id",
        "film_id",
        (_POPULARITY_WEIGHT * F.col("appeal") / total_popularity).alias("score"),
    )


def recommend(
    views: DataFrame, catalog: Catalog, k: int, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the top `k` unseen films per client. `views` must be unique by client and film.

    A film's score is its mean weight in the viewed films' vectors, times the number of those
    vectors that contain it, because agreement among several films is what signals a preference.
    """
    view_counts = views.groupBy("client_id").agg(F.count("*").alias("seen"))
    encoder = IdEncoder(catalog.films())
    views = materialize(encoder.encode(views, "film_id"))
    films = materialize(
        _with_popularity(encoder.encode(catalog.films(), "film_id"), views)
    )
    support = (
        lookup_join(
            views,
            _build_neighbour_vectors(
                _encode_credits(catalog, encoder), films, num_neighbours
            ),
            "film_id",
        )
        .groupBy("client_id", "neighbour")
        .agg((F.sum("weight") / _SHARE_SCALE * F.count("*")).alias("support"))
    )
    personalized = lookup_join(support, view_counts, "client_id").select(
        "client_id", "neighbour", F.col("support") / F.col("seen")
    )
    candidates = _popular_candidates(films, view_counts, k).union(personalized)
    scores = candidates.groupBy("client_id", "film_id").agg(
        F.max("score").alias("score")
    )
    unseen = scores.join(views, ["client_id", "film_id"], "left_anti")
    ranked = top_k(unseen, ["client_id"], [F.desc("score"), "film_id"], k)
    return encoder.decode(ranked, "film_id").select(
        "client_id", "rank", "film_id", "score"
    )
