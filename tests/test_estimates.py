"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cinefold.plans.reports.genres import QUANTILES
from cinefold.plans.reports.jobs import approx_people_per_genre, approx_rating_quantiles
from cinefold.specs import load_spec
from tests.compare import query_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_people_per_genre(spark, data_dir):
    exact_counts = {
        (row["genre_id"], row["period"]): row["people"]
        for row in query_rows(data_dir, load_spec("exact_people_per_genre"))
    }
    estimates = {
        (row.genre_id, row.period): row.people
        for row in approx_people_per_genre(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_rating_quantiles(spark, data_dir):
    ratings_by_genre = {
        row["genre_id"]: row["ratings"]
        for row in query_rows(data_dir, load_spec("sorted_ratings_per_genre"))
    }
    estimates = approx_rating_quantiles(spark, data_dir).collect()
    assert {row.genre_id: row.rated for row in estimates} == {
        genre_id: len(ratings) for genre_id, ratings in ratings_by_genre.items()
    }
    for row in estimates:
        ratings = ratings_by_genre[row.genre_id]
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(ratings, row[name]) + 1,
                bisect_right(ratings, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * row.rated) for rank in ranks)
                <= 0.01 * row.rated + 1
            )
