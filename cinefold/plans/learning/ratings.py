"""Rating prediction from a film's type, decade, genres and people.

Each feature, such as a genre or a director, is target-encoded as an effect: its films' average
deviation from the global mean rating, shrunk towards zero when it has few films. A small ridge
regression then fits one weight per feature kind. The effects are stored as a table, so the model
scales to any number of people.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.credits import normalize_role
from cinefold.functions.dates import decade
from cinefold.functions.ratings import valid_rating_or_null
from cinefold.model import CREDITS, GENRE_LINKS, MAX_RATING, MIN_RATING, ROLES
from cinefold.operators.joins import lookup_join, union_all
from cinefold.storage.scratch import materialize
from cinefold.storage.store import Replace, TableStore

FEATURE_KINDS = ("type", "decade", "genre", *ROLES)

# Pseudo-count: each effect is smoothed with this many films at the mean rating.
_SHRINKAGE = 3
_RIDGE_PENALTY = 100.0
_FEATURE_KEY = ["kind", "value"]


@dataclass(frozen=True)
class RatingModel:
    """The `effect` of each feature, plus one row with the `mean` and a weight per feature kind."""

    effects: DataFrame
    weights: DataFrame

    def save(self, store: TableStore) -> None:
        store.commit(
            Replace("effects", self.effects, _FEATURE_KEY),
            Replace("weights", self.weights),
        )

    @classmethod
    def load(cls, store: TableStore) -> "RatingModel":
        return cls(store.read("effects"), store.read("weights"))

    def predict(self, catalog: Catalog) -> DataFrame:
        """Return each `film_id` with its `predicted` rating. Actual ratings are not read."""
        weights = self.weights.first()
        film_effects = _mean_effects(
            lookup_join(_extract_features(catalog), self.effects, _FEATURE_KEY, "left"),
            F.col("effect"),
        )
        prediction = sum(
            (F.col(kind) * weights[kind] for kind in FEATURE_KINDS),
            F.lit(weights["mean"]),
        )
        clamped = F.greatest(F.least(prediction, F.lit(MAX_RATING)), F.lit(MIN_RATING))
        return film_effects.select("film_id", F.round(clamped, 3).alias("predicted"))


def _extract_features(catalog: Catalog, *film_columns: str) -> DataFrame:
    """Return each film's distinct features. Type and decade are always included, even if null."""
    film_features = F.create_map(
        F.lit("type"),
        "type",
        F.lit("decade"),
        decade(F.col("creation_date")).cast("string"),
    )
    link_features = union_all(
        catalog.links(link).select(
            "film_id", kind.alias("kind"), F.col("target_id").alias("value")
        )
        for link, kind in (
            (CREDITS, normalize_role(F.col("role"))),
            (GENRE_LINKS, F.lit("genre")),
        )
    )
    return catalog.films(
        *film_columns, F.explode(film_features).alias(*_FEATURE_KEY)
    ).unionByName(
        lookup_join(
            link_features.filter(F.col("kind").isin("genre", *ROLES)),
            catalog.films(*film_columns),
            "film_id",
        ).distinct()
    )


def _mean_effects(features: DataFrame, effect: Column, *film_columns: str) -> DataFrame:
    """Pivot to one row per film, with the mean effect for each feature kind."""
    imputed = F.coalesce(effect, F.lit(0.0))
    means = (
        F.avg(F.when(F.col("kind") == kind, imputed)).alias(kind)
        for kind in FEATURE_KINDS
    )
    return (
        features.groupBy("film_id", *film_columns)
        .agg(*means)
        .fillna(0.0, list(FEATURE_KINDS))
    )


def fit_rating_model(catalog: Catalog) -> RatingModel:
    """Fit the model on all films with a valid rating.

    The regression is trained on leave-one-out effects to avoid target leakage. Otherwise a person
    with a single film would appear to predict its rating perfectly.
    """
    rated = catalog.film_work.filter(valid_rating_or_null(F.col("rating")).isNotNull())
    mean = rated.select(F.avg("rating")).first()[0] or (MIN_RATING + MAX_RATING) / 2
    features = materialize(
        _extract_features(catalog.with_tables(film_work=rated), "rating")
    )
    residual = F.col("rating") - mean
    sums = features.groupBy(*_FEATURE_KEY).agg(
        F.sum(residual).alias("sum"), F.count("*").alias("films")
    )

    leave_one_out = (F.col("sum") - residual) / (F.col("films") - 1 + _SHRINKAGE)
    film_effects = _mean_effects(
        lookup_join(features, sums, _FEATURE_KEY), leave_one_out, "rating"
    )
    columns = [*map(F.col, FEATURE_KINDS), residual]
    products = film_effects.select(
        *(F.sum(F.col(kind) * other) for kind in FEATURE_KINDS for other in columns)
    )
    moments = np.array([total or 0.0 for total in products.first()]).reshape(
        len(FEATURE_KINDS), -1
    )
    coefs = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURE_KINDS)), moments[:, -1]
    )

    weights = {"mean": mean, **dict(zip(FEATURE_KINDS, coefs.tolist()))}
    single_row = rated.sparkSession.range(1, numPartitions=1)
    return RatingModel(
        sums.select(
            *_FEATURE_KEY,
            (F.col("sum") / (F.col("films") + _SHRINKAGE)).alias("effect")
        ),
        single_row.select(
            *(F.lit(weight).alias(name) for name, weight in weights.items())
        ),
    )
