"""Collaboration graph analysis, where people are connected by shared films."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.catalog import Catalog
from cinefold.functions.ratings import rating_in_range
from cinefold.model import CREDITS
from cinefold.operators.graph import (
    connected_components,
    shortest_distances,
    member_pagerank,
    propagate_labels,
)
from cinefold.operators.joins import lookup_join
from cinefold.operators.numbering import IdEncoder
from cinefold.storage.scratch import materialize


def memberships(catalog: Catalog) -> DataFrame:
    """Return distinct person (`member`) to film (`group`) edges, excluding orphan credits."""
    pairs = lookup_join(catalog.pairs(CREDITS), catalog.films(), "film_id", "left_semi")
    return materialize(
        pairs.select(
            F.col("person_id").alias("member"), F.col("film_id").alias("group")
        )
    )


def _join_to_all_people(catalog: Catalog, results: DataFrame) -> DataFrame:
    """Left join all people to `results` on `member`, then rename that key to `person_id`."""
    people = catalog.person.select(F.col("id").alias("member"))
    return people.join(results, "member", "left").withColumnRenamed(
        "member", "person_id"
    )


def find_person_components(catalog: Catalog) -> DataFrame:
    """Return each person's connected component: its minimum id, person count and film count."""
    edges = memberships(catalog)
    anchors = materialize(edges.groupBy("group").agg(F.min("member").alias("a")))
    person_edges = lookup_join(edges, anchors, "group").select(
        "a", F.col("member").alias("b")
    )
    film_counts = anchors.groupBy(F.col("a").alias("person_id")).agg(
        F.count("*").alias("anchored")
    )

    labelled = _join_to_all_people(
        catalog, connected_components(person_edges).toDF("member", "component")
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "person_id"))
    component_stats = (
        labelled.join(film_counts, "person_id", "left")
        .groupBy("component")
        .agg(
            F.min("person_id").alias("component_id"),
            F.count("*").alias("people"),
            F.coalesce(F.sum("anchored"), F.lit(0)).alias("films"),
        )
    )
    return lookup_join(labelled, component_stats, "component").drop("component")


def distance_to_best_films(catalog: Catalog) -> DataFrame:
    """Return each person's shortest-path distance to anyone credited on a top-rated film."""
    rated = catalog.film_work.filter(rating_in_range(F.col("rating")))
    top_rated = rated.filter(F.col("rating") == rated.select(F.max("rating")).scalar())
    edges = memberships(catalog)
    sources = lookup_join(
        edges, top_rated.select(F.col("id").alias("group")), "group", "left_semi"
    )
    distances = _join_to_all_people(catalog, shortest_distances(edges, sources))
    return distances.select(
        "person_id", "distance", F.col("nearest").alias("nearest_id")
    )


def compute_influence(catalog: Catalog, iterations: int, damping: float) -> DataFrame:
    """Return each credited person's film count and PageRank score."""
    return member_pagerank(memberships(catalog), iterations, damping).toDF(
        "person_id", "films", "score"
    )


def detect_communities(catalog: Catalog, iterations: int) -> DataFrame:
    """Return each person's community, found by label propagation, and its size.

    Every label vote is shuffled, so ids are encoded as order-preserving integers to shrink it.
    """
    person_encoder = IdEncoder(catalog.person.select("id"))
    film_encoder = IdEncoder(catalog.films())
    credits = catalog.person_film_work.select("person_id", "film_work_id").toDF(
        "member", "group"
    )
    edges = materialize(
        person_encoder.encode(
            film_encoder.encode(credits, "group"), "member"
        ).distinct()
    )
    labels = propagate_labels(edges, iterations)
    labelled = _join_to_all_people(
        catalog, person_encoder.decode(person_encoder.decode(labels, "label"), "member")
    )
    communities = labelled.select(
        "person_id", F.coalesce("label", "person_id").alias("community_id")
    )
    sizes = communities.groupBy("community_id").agg(F.count("*").alias("people"))
    return lookup_join(communities, sizes, "community_id")
