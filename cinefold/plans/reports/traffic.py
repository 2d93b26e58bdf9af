"""Film view statistics from the API request log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.dates import add_duration
from cinefold.operators.ordering import transform_groups, top_k
from cinefold.plans.api.requests import film_views
from cinefold.storage.scratch import materialize


def top_next_films(
    requests: DataFrame, catalog: Catalog, max_gap: timedelta, top_n: int
) -> DataFrame:
    """Return the `top_n` films viewed next after each film.

    Films are ranked by distinct `clients`, then by number of transitions (`steps`).
    """
    client_requests = requests.filter(F.col("client_id").isNotNull())
    views = film_views(
        client_requests, catalog, "client_id", "requested_at", "request_id"
    )
    views_with_previous = transform_groups(
        views.withColumn("view", F.struct("film_id", "requested_at")),
        ["client_id"],
        lambda df, groups: groups.previous(
            df, ["requested_at", "request_id"], "view", "before"
        ),
        sized_like=client_requests,
    )
    within_gap = F.col("requested_at") <= add_duration(
        F.col("before.requested_at"), max_gap
    )
    transitions = views_with_previous.filter(
        within_gap & (F.col("before.film_id") != F.col("film_id"))
    ).select("before.film_id", F.col("film_id").alias("next_film_id"), "client_id")
    transition_counts = transitions.groupBy("film_id", "next_film_id").agg(
        F.count_distinct("client_id").alias("clients"), F.count("*").alias("steps")
    )
    ranked = top_k(
        transition_counts,
        ["film_id"],
        [F.desc("clients"), F.desc("steps"), "next_film_id"],
        top_n,
    )
    return ranked.select("film_id", "rank", "next_film_id", "clients", "steps")


def popular_films(requests: DataFrame, catalog: Catalog, one_in: int) -> DataFrame:
    """Return films with at least 1/`one_in` of all views, with `views` and `total_views`.

    The counts are exact. Deduplicating the log is the expensive step, and after that partial
    aggregation is as cheap as a sketch would be.
    """
    views = film_views(requests, catalog, "request_id")
    view_counts = materialize(views.groupBy("film_id").agg(F.count("*").alias("views")))
    counts_with_total = view_counts.withColumn(
        "total_views", view_counts.select(F.sum("views")).scalar()
    )
    popular = counts_with_total.filter(F.col("views") * one_in >= F.col("total_views"))
    return catalog.films("title").join(popular, "film_id")
