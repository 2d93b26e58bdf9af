"""Graph jobs over the credits, for browsing related people and films."""

from pyspark.sql import DataFrame, SparkSession

from cinefold.job import job
from cinefold.operators.similarity import find_similar_sets
from cinefold.plans.network import collaboration
from cinefold.plans.network.partnerships import repeat_partnerships
from cinefold.sources.tables import read_catalog


@job
def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, to reveal isolated groups."""
    return collaboration.find_person_components(read_catalog(spark, data_dir))


@job
def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance, in shared-film hops, to the top-rated films' contributors."""
    return collaboration.distance_to_best_films(read_catalog(spark, data_dir))


@job
def person_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each credited person's PageRank centrality, as a ranking signal for person search."""
    return collaboration.compute_influence(
        read_catalog(spark, data_dir), iterations, damping
    )


@job
def collaboration_communities(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Detect communities of people who often work together."""
    return collaboration.detect_communities(read_catalog(spark, data_dir), iterations)


@job
def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the directors and actors who have made at least two films together."""
    return repeat_partnerships(read_catalog(spark, data_dir))


@job
def similar_films_by_cast(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find pairs of films with largely overlapping casts, such as sequels and duplicate records."""
    casts = collaboration.memberships(read_catalog(spark, data_dir))
    pairs = find_similar_sets(casts, "group", "member", min_similarity, min_shared)
    return pairs.withColumnsRenamed({"a": "film_a", "b": "film_b"})
