"""Score document quality by combining a text classifier with hierarchical site priors.

A classifier over word and surface features provides the evidence for each document. That evidence
updates a site-specific prior: the fraction of good documents under the same path, shrunk toward
the host's fraction, which is in turn shrunk toward the corpus's. The shrinkage strength of each
level is estimated from its between-group variance (empirical Bayes), so a site with few documents
stays close to its parent and an uninformative level has no effect.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import ColumnBatch, apply_text_udf
from cinefold.llm.corpus import document_id, materialize_with_shuffle_cleanup
from cinefold.llm.text_classifier import train_classifier
from cinefold.operators.joins import lookup_join

_MAX_PROBABILITY = 1 - 1e-9
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9


def host_and_path(url: Column) -> list[Column]:
    """Return the site levels of a URL: its host and the first directory of its path."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return [F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[Column],
    min_score: float = 0.5,
    max_training_rows: int = 50_000,
    labelled_docs: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `text_score`, `site_prior`, the posterior `score` and `keep` for each row.

    `labels` assigns a `quality` of 0 or 1 to some `doc_id`s in `labelled_docs` (default: `docs`).
    Null labels are ignored and conflicting labels count as 0. The classifier is trained on a
    hash-based sample of at most `max_training_rows` labelled rows. Priors are leave-one-out
    estimates from the text scores of all documents.

    `levels` defines the site hierarchy from coarsest to finest, with null treated as a regular
    value. Text that is null or has no words scores 0. Duplicate rows are counted separately, and
    the `min_score` threshold is inclusive.
    """
    spark = docs.sparkSession
    training_df = docs if labelled_docs is None else labelled_docs
    classifier = train_classifier(training_df, labels, max_training_rows)
    classifier_broadcast = spark.sparkContext.broadcast(classifier)

    def predict_log_odds(texts: pa.Array) -> ColumnBatch:
        return {"log_odds": classifier_broadcast.value.log_odds(texts)}

    prediction = apply_text_udf(spark, predict_log_odds, "log_odds double")["log_odds"]
    log_odds = F.col("log_odds")
    site_cols = [f"site_{depth}" for depth in range(len(levels))]
    site_exprs = (
        level.cast("string").alias(name) for level, name in zip(levels, site_cols)
    )
    text_scores_df = materialize_with_shuffle_cleanup(
        docs.select(document_id(), *site_exprs, prediction.alias("log_odds"))
    ).select(
        "doc_id",
        *site_cols,
        (log_odds - classifier.base_log_odds).alias("evidence"),
        F.coalesce(_sigmoid(log_odds), F.lit(0.0)).alias("text_score"),
    )
    prior = F.greatest(
        F.least("site_prior", F.lit(_MAX_PROBABILITY)), F.lit(1 - _MAX_PROBABILITY)
    )
    score = F.coalesce(
        _sigmoid(F.log(prior / (1 - prior)) + F.col("evidence")), F.lit(0.0)
    )
    scored_df = with_site_priors(text_scores_df, site_cols).select(
        "doc_id", "text_score", "site_prior", score.alias("score")
    )
    return scored_df.withColumn("keep", F.col("score") >= min_score)


def with_site_priors(df: DataFrame, site_cols: Sequence[str]) -> DataFrame:
    """Add `site_prior`, the leave-one-out estimate of each row's `text_score`.

    The input is aggregated once, at the finest site level. Every level is rolled up from those
    aggregates, and only a few scalars per level are collected to the driver.
    """
    score = F.col("text_score")
    agg_exprs = [
        F.count("*").alias("n"),
        F.sum(score).alias("sum"),
        F.sum(score**2).alias("squares"),
    ]
    leaf_stats_df = materialize_with_shuffle_cleanup(
        df.groupBy(*site_cols).agg(*agg_exprs)
    )
    global_mean = (
        leaf_stats_df.select(F.try_divide(F.sum("sum"), F.sum("n"))).first()[0] or 0.0
    )
    hierarchy_df = leaf_stats_df.withColumn("parent_mean", F.lit(global_mean))
    prior = F.lit(global_mean)
    for depth in range(len(site_cols)):
        keys = list(site_cols[: depth + 1])
        group_stats_df = hierarchy_df.groupBy(*keys).agg(
            F.first("parent_mean").alias("parent_mean"),
            *(F.sum(name).alias(name) for name in ("n", "sum", "squares")),
        )
        strength = _estimate_prior_strength(group_stats_df)
        posterior_mean = (F.col("sum") + strength * F.col("parent_mean")) / (
            F.col("n") + strength
        )
        count_col, sum_col = f"n_{depth}", f"sum_{depth}"
        posteriors_df = group_stats_df.select(*keys, "n", "sum", posterior_mean).toDF(
            *keys, count_col, sum_col, "parent_mean"
        )
        hierarchy_df = materialize_with_shuffle_cleanup(
            lookup_join(hierarchy_df.drop("parent_mean"), posteriors_df, keys)
        )
        prior = (F.col(sum_col) - score + strength * prior) / (
            F.col(count_col) - 1 + strength
        )
    joined_df = (
        lookup_join(
            df, hierarchy_df.drop("n", "sum", "squares", "parent_mean"), site_cols
        )
        if site_cols
        else df
    )
    return joined_df.select(*df.columns, prior.alias("site_prior"))


def _estimate_prior_strength(group_stats_df: DataFrame) -> float:
    """Estimate the pseudo-count given to the parent mean, using the method of moments.

    Under a beta prior of strength s, the intraclass correlation is 1 / (s + 1). Groups are
    weighted by the log of their size so that one very large site does not dominate the estimate.
    """
    n = F.col("n").cast("double")
    mean = F.col("parent_mean")
    deviation = F.col("sum") - n * mean
    squared_deviation = F.col("squares") - 2 * mean * F.col("sum") + n * mean**2
    covariance = (deviation**2 - squared_deviation) / (n * (n - 1))
    pooled_correlation = F.try_divide(
        F.sum(F.log(n) * covariance), F.sum(F.log(n) * mean * (1 - mean))
    )
    correlation = (
        group_stats_df.filter(n > 1).select(pooled_correlation).first()[0] or 0.0
    )
    return max(1 / max(correlation, 1 / _MAX_STRENGTH) - 1, _MIN_STRENGTH)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
