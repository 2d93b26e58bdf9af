"""Column expressions for ratings. A stored rating of 0 means "not rated yet"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.model import MAX_RATING, MIN_RATING


def rating_in_range(rating: Column) -> Column:
    """Check that the rating is in range. NaN fails because Spark orders it above every number."""
    return rating.between(MIN_RATING, MAX_RATING)


def display_rating(rating: Column) -> Column:
    """Return the rating as shown by the read API, with 0 replaced by null."""
    return F.when(rating != 0, rating)


def valid_rating_or_null(rating: Column) -> Column:
    """Return the rating if it is valid for averages and rankings, otherwise null."""
    return F.when((rating > MIN_RATING) & (rating <= MAX_RATING), rating)
