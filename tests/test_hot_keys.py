"""Tests that jobs return complete results on skewed data where a naive self-join would not finish."""

import random
from datetime import date

import pytest

from cinefold import read_catalog
from cinefold.plans.learning.jobs import recommend_films
from cinefold.plans.network import partnerships
from cinefold.plans.network.jobs import director_actor_pairs, similar_films_by_cast
from cinefold.plans.quality.jobs import merge_duplicate_people
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.tables import credits, film, person, view, write_tables

# A self-join on a key with this many rows would produce billions of rows.
HOT_KEY_ROWS = 50_000


def make_numbered_rows(make_id, count: int, **columns) -> list[dict]:
    return [{"id": make_id(number), **columns} for number in range(count)]


def test_partnerships_with_one_huge_cast(spark, tmp_path):
    hot_film_credits = [
        (0, number, "director" if number % 2 else "actor")
        for number in range(2 * HOT_KEY_ROWS)
    ]
    solo_credits = [(number + 1, number, role) for _, number, role in hot_film_credits]
    data_dir = write_tables(
        tmp_path,
        film_work=make_numbered_rows(film, 2 * HOT_KEY_ROWS + 1),
        person=make_numbered_rows(person, 2 * HOT_KEY_ROWS),
        person_film_work=credits(*hot_film_credits, *solo_credits, (2, 2, "actor")),
    )
    [pair] = director_actor_pairs(spark, data_dir).collect()
    assert pair[:4] == (person(1), person(2), 2, 1.0)


@pytest.mark.parametrize("cast", [1000, 2000])
def test_multiple_huge_casts_generate_no_extra_candidate_pairs(spark, tmp_path, cast):
    def make_group_credits(group: int, role: str, *film_numbers: int) -> list[tuple]:
        return [
            (film_number, group * cast + i, role)
            for film_number in film_numbers
            for i in range(cast)
        ]

    # Each person is in two huge casts but shares at most one with anyone in the other role.
    credit_rows = make_group_credits(0, "director", 0, 1) + make_group_credits(
        1, "actor", 1, 2
    )
    credit_rows += make_group_credits(2, "director", 2, 3) + make_group_credits(
        3, "actor", 3, 0
    )
    data_dir = write_tables(
        tmp_path,
        film_work=make_numbered_rows(film, 4),
        person=make_numbered_rows(person, 4 * cast),
        person_film_work=credits(*credit_rows, (0, cast, "actor")),
    )
    candidates_df = partnerships.find_candidate_pairs(
        partnerships.flag_heavy_credits(read_catalog(spark, data_dir))
    )
    assert (
        candidates_df.count() == director_actor_pairs(spark, data_dir).count() == cast
    )


def test_partnerships_are_independent_of_skew_thresholds(
    strained, tmp_path, monkeypatch
):
    monkeypatch.setattr(partnerships, "LIGHT_SIDE", 2)
    monkeypatch.setattr(partnerships, "MAX_LISTED_FILMS", 3)
    rng = random.Random(0)
    films = [
        {"id": film(n), "creation_date": date(2000 + n * 7 % 24, 1, 1)}
        for n in range(1, 24)
    ]
    credit_rows = [
        (film_number, rng.randrange(30), rng.choice(["actor", "director"]))
        for film_number in range(24)
        for _ in range(rng.randint(2, 16))
    ]
    data_dir = write_tables(
        tmp_path,
        film_work=films + make_numbered_rows(film, 1),
        person=make_numbered_rows(person, 30),
        person_film_work=credits(*credit_rows),
    )
    expected = query_rows(data_dir, load_spec("director_actor_pairs"))
    assert_same_rows(director_actor_pairs(strained, data_dir), expected)


def test_similar_films_with_two_actors_in_every_film(spark, tmp_path):
    credit_rows = [
        (number, actor, "actor")
        for number in range(HOT_KEY_ROWS)
        for actor in (0, 1, max(number, 1) + 1)
    ]
    data_dir = write_tables(
        tmp_path,
        film_work=make_numbered_rows(film, HOT_KEY_ROWS),
        person=make_numbered_rows(person, HOT_KEY_ROWS + 1),
        person_film_work=credits(*credit_rows),
    )
    [pair] = similar_films_by_cast(spark, data_dir).collect()
    assert tuple(pair) == (film(0), film(1), 3, 1.0)


def test_merges_huge_cast_with_identical_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        film_work=make_numbered_rows(film, 1),
        person=make_numbered_rows(person, HOT_KEY_ROWS, full_name="Ann Leeson"),
        person_film_work=credits(
            *((0, number, "actor") for number in range(HOT_KEY_ROWS))
        ),
    )
    group_counts_df = (
        merge_duplicate_people(spark, data_dir)
        .groupBy("survivor_id", "group_size")
        .count()
    )
    assert list(map(tuple, group_counts_df.collect())) == [
        (person(0), HOT_KEY_ROWS, HOT_KEY_ROWS)
    ]


def test_recommendations_when_all_clients_view_a_film_with_a_huge_cast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        film_work=make_numbered_rows(film, 2),
        person=make_numbered_rows(person, HOT_KEY_ROWS),
        person_film_work=credits(
            *((0, number, "actor") for number in range(HOT_KEY_ROWS))
        ),
        api_requests=[
            view(number, film(0), 0, client_id=number) for number in range(HOT_KEY_ROWS)
        ],
    )
    assert dict(
        recommend_films(spark, data_dir).groupBy("film_id").count().collect()
    ) == {film(1): HOT_KEY_ROWS}
