"""Jobs that train models on historical data and score newer data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import timestamp_literal
from cinefold.functions.ratings import valid_rating_or_null
from cinefold.job import job
from cinefold.operators.skew import repartition_if_small
from cinefold.plans.api.requests import film_views
from cinefold.plans.learning.genres import fit_genre_model, score_genres
from cinefold.plans.learning.ratings import RatingModel, fit_rating_model
from cinefold.plans.learning.recommendations import recommend
from cinefold.plans.learning.themes import fit_theme_model, tag_films
from cinefold.snapshot import TRAIN_ON_FILMS_BEFORE, TRAIN_ON_VIEWS_BEFORE
from cinefold.sources.tables import read_catalog, read_table
from cinefold.storage.location import Location
from cinefold.storage.scratch import materialize
from cinefold.storage.store import Replace, open_store


def _split_train_test(catalog: Catalog, cutoff: datetime) -> tuple[Catalog, Catalog]:
    """Split the catalog into films created before the cutoff (train) and all others (test)."""
    is_train = F.col("created") < timestamp_literal(cutoff)
    return (
        catalog.with_tables(film_work=catalog.film_work.filter(is_train)),
        catalog.with_tables(
            film_work=catalog.film_work.filter(~is_train | F.col("created").isNull())
        ),
    )


@job
def suggest_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAIN_ON_FILMS_BEFORE,
    suggestions: int = 3,
) -> DataFrame:
    """Train a genre model on older films' text, save it, and suggest genres for newer films."""
    train, test = _split_train_test(read_catalog(spark, data_dir), cutoff)
    store = open_store(spark, output_dir)
    store.commit(
        Replace(
            "genre_model", fit_genre_model(train, suggestions), ["term", "genre_id"]
        )
    )
    return score_genres(test.film_work, store.read("genre_model"), suggestions)


@job
def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAIN_ON_FILMS_BEFORE,
) -> DataFrame:
    """Train a rating model on older films, save it, and predict ratings for newer films."""
    train, test = _split_train_test(read_catalog(spark, data_dir), cutoff)
    store = open_store(spark, output_dir)
    fit_rating_model(train).save(store)
    actual_ratings = test.films(valid_rating_or_null(F.col("rating")).alias("rating"))
    return actual_ratings.join(RatingModel.load(store).predict(test), "film_id")


@job
def recommend_films(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAIN_ON_VIEWS_BEFORE,
    best: int = 10,
) -> DataFrame:
    """Recommend unseen films to every client who viewed a film before the cutoff."""
    catalog = read_catalog(spark, data_dir)
    requests = read_table(spark, data_dir, "api_requests")
    train_requests = requests.filter(
        F.col("client_id").isNotNull()
        & (F.col("requested_at") < timestamp_literal(cutoff))
    )
    return recommend(
        materialize(film_views(train_requests, catalog, "client_id")), catalog, best
    )


@job
def description_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, themes: int = 40
) -> DataFrame:
    """Cluster descriptions into themes, and tag each film with its theme and the theme's top words.

    A film with no in-vocabulary words gets a null theme. The model is saved if `output_dir` is set.
    """
    films = repartition_if_small(read_table(spark, data_dir, "film_work"), "id")
    model = fit_theme_model(films, themes)
    if model and output_dir:
        model.save(Location(spark, output_dir))
    return tag_films(films, model)
