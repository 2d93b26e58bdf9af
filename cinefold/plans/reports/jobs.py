"""Jobs that precompute data for the browsing pages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cinefold.job import job
from cinefold.plans.reports import genres, traffic
from cinefold.plans.reports.careers import filmographies
from cinefold.sources.tables import read_catalog, read_table


@job
def genre_facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and average their ratings for every combination of genre, type and decade."""
    return genres.facet_cube(read_catalog(spark, data_dir))


@job
def top_films_per_genre(
    spark: SparkSession, data_dir: str, per_genre: int = 50
) -> DataFrame:
    """List the top-rated films in each genre, with their directors."""
    return genres.best_films(read_catalog(spark, data_dir), per_genre)


@job
def approx_people_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people credited in each genre, by decade and overall."""
    return genres.estimate_people_per_genre(read_catalog(spark, data_dir))


@job
def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating quantiles for each genre."""
    return genres.rating_quantiles(read_catalog(spark, data_dir))


@job
def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every person's career: films by role, active years, mean rating and main genre."""
    return filmographies(read_catalog(spark, data_dir))


@job
def films_viewed_next(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = timedelta(minutes=30),
    best: int = 5,
) -> DataFrame:
    """For each film, list the films that clients most often view next."""
    requests = read_table(spark, data_dir, "api_requests")
    return traffic.top_next_films(requests, read_catalog(spark, data_dir), within, best)


@job
def approx_popular_films(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find films that account for a large share of all lookups, as candidates for caching."""
    requests = read_table(spark, data_dir, "api_requests")
    return traffic.popular_films(requests, read_catalog(spark, data_dir), one_in)
