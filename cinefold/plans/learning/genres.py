"""Genre prediction from a film's title and description.

A genre's score is its prior (its overall share of films) plus, for each distinct term in the text,
how much more frequent the genre is among films containing that term. The model is stored as a table
of terms, so it scales with the vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.text import words
from cinefold.model import GENRE_LINKS
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import top_k
from cinefold.storage.scratch import materialize

# Pseudo-count that smooths a term's genre distribution towards the prior, downweighting rare terms.
_SMOOTHING = 3

# A term counts as evidence for a genre only if its lift over the prior exceeds this threshold.
_MIN_LIFT = 2.5

# Round scores so that floating-point summation order cannot change a ranking.
_SCORE_DECIMALS = 9

# Appended to every text to represent the film itself. Real terms are never empty, so none collide.
_SENTINEL_TERM = ""


def _terms() -> Column:
    distinct_terms = F.array_distinct(words(F.concat_ws(" ", "title", "description")))
    return F.explode(F.array_append(distinct_terms, _SENTINEL_TERM)).alias("term")


def fit_genre_model(catalog: Catalog, num_suggestions: int) -> DataFrame:
    """Fit the model: `term`, `genre_id`, the genre's prior `share` and the term's `evidence`.

    The `num_suggestions` most frequent genres are candidates for every film. No genre without
    evidence can outscore them, so the other genres need no fallback rows.
    """
    labels = (
        catalog.pairs(GENRE_LINKS)
        .groupBy("film_id")
        .agg(F.collect_list("genre_id").alias("genres"))
    )
    labelled_films = catalog.films("title", "description").join(labels, "film_id")
    genre_or_total = F.explode(
        F.array_append("genres", F.lit(None).cast("string"))
    ).alias("genre_id")
    occurrences = labelled_films.select(_terms(), "genres").select(
        "term", genre_or_total
    )
    counts = materialize(
        occurrences.groupBy("term", "genre_id").agg(F.count("*").alias("films"))
    )

    totals = counts.filter(F.col("genre_id").isNull()).select(
        "term", F.col("films").alias("total")
    )
    genre_counts = counts.filter(F.col("genre_id").isNotNull()).join(totals, "term")
    films = F.col("films")
    total = F.col("total")
    prior = F.col("share")
    priors = genre_counts.filter(F.col("term") == _SENTINEL_TERM).select(
        "genre_id", (films / total).alias("share")
    )
    predictive_terms = lookup_join(
        genre_counts,
        priors,
        "genre_id",
        also=(films > 1) & (films > _MIN_LIFT * prior * total),
    )
    evidence = (films + _SMOOTHING * prior) / (total + _SMOOTHING) - prior
    top_genres = priors.orderBy(F.desc("share"), "genre_id").limit(num_suggestions)
    return union_all(
        [
            predictive_terms.select(
                "term", "genre_id", "share", evidence.alias("evidence")
            ),
            top_genres.withColumns(
                {"term": F.lit(_SENTINEL_TERM), "evidence": F.lit(0.0)}
            ),
        ]
    )


def score_genres(films: DataFrame, model: DataFrame, num_suggestions: int) -> DataFrame:
    """Return the top-scoring genres for each film, with `rank` and `score`."""
    matches = lookup_join(
        films.select(F.col("id").alias("film_id"), _terms()), model, "term"
    )
    score = F.round(F.max("share") + F.sum("evidence"), _SCORE_DECIMALS)
    scores = matches.groupBy("film_id", "genre_id").agg(score.alias("score"))
    ranked = top_k(scores, ["film_id"], [F.desc("score"), "genre_id"], num_suggestions)
    return ranked.select("film_id", "rank", "genre_id", "score")
