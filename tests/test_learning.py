"""Check that the models beat simple baselines on held-out data, without data leakage."""

import math
import random
import shutil
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import pytest

from cinefold import read_catalog, read_table
from cinefold.plans.learning import jobs
from cinefold.plans.learning.genres import score_genres
from cinefold.plans.learning.ratings import RatingModel
from cinefold.plans.learning.themes import ThemeModel, tag_films
from cinefold.snapshot import TRAIN_ON_VIEWS_BEFORE
from cinefold.specs import load_spec
from cinefold.storage.location import Location
from cinefold.storage.store import open_store
from tests.compare import assert_same_rows, query_rows
from tests.tables import film, write_rows, write_tables

BEFORE_CUTOFF_FILTER = "created < TIMESTAMPTZ '2024-01-01 00:00:00+00'"


def get_newer_film_ids(data_dir: str) -> set[str]:
    return {
        row["id"]
        for row in query_rows(
            data_dir, f"FROM film_work WHERE ({BEFORE_CUTOFF_FILTER}) IS NOT true"
        )
    }


def get_genres_by_film(data_dir: str) -> dict[str, set]:
    genres_by_film = defaultdict(set)
    for row in query_rows(data_dir, load_spec("film_genre_pairs")):
        genres_by_film[row["film_id"]].add(row["genre_id"])
    return genres_by_film


def copy_data_replacing_table(
    data_dir: str, target_dir: Path, table: str, query: str
) -> str:
    """Copy the dataset, replace one table with the result of a SQL query, and return the new path."""
    shutil.copytree(data_dir, target_dir)
    write_rows(target_dir / f"{table}.parquet", table, query_rows(data_dir, query))
    return str(target_dir)


def validate_and_get_rankings(result_df, group_col: str, item_col: str) -> dict:
    """Validate ranks and scores, then return each group's items in rank order."""
    rows_by_group = defaultdict(list)
    for row in sorted(result_df.collect(), key=lambda row: row.rank):
        rows_by_group[row[group_col]].append(row)
    for rows in rows_by_group.values():
        scores = [row.score for row in rows]
        assert [row.rank for row in rows] == list(
            range(1, len({row[item_col] for row in rows}) + 1)
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return {key: [row[item_col] for row in rows] for key, rows in rows_by_group.items()}


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_genre_suggestions_beat_most_common_genre_baseline(spark, data, request):
    data_dir = request.getfixturevalue(data)
    suggestions = validate_and_get_rankings(
        jobs.suggest_genres(spark, data_dir), "film_id", "genre_id"
    )
    genres_by_film = get_genres_by_film(data_dir)
    holdout_ids = get_newer_film_ids(data_dir)
    [(most_common_genre, _)] = Counter(
        genre
        for film_id in genres_by_film.keys() - holdout_ids
        for genre in genres_by_film[film_id]
    ).most_common(1)
    hits = sum(
        suggestions[film_id][0] in genres_by_film[film_id] for film_id in holdout_ids
    )
    assert hits >= 1.5 * sum(
        most_common_genre in genres_by_film[film_id] for film_id in holdout_ids
    )


def test_suggests_genres_for_all_holdout_films_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    result_df = jobs.suggest_genres(spark, awkward_dir, str(tmp_path / "model"))
    suggestion_counts = {
        film_id: len(genres)
        for film_id, genres in validate_and_get_rankings(
            result_df, "film_id", "genre_id"
        ).items()
    }
    assert suggestion_counts == dict.fromkeys(get_newer_film_ids(awkward_dir), 3)
    train_films_sql = f"SELECT id FROM film_work WHERE {BEFORE_CUTOFF_FILTER}"
    train_links_sql = f"FROM genre_film_work WHERE film_work_id IN ({train_films_sql})"
    masked_dir = copy_data_replacing_table(
        awkward_dir, tmp_path / "data", "genre_film_work", train_links_sql
    )
    assert_same_rows(jobs.suggest_genres(spark, masked_dir), result_df)

    unseen_film_df = spark.createDataFrame(
        [("later", "unheard-of words", "")], ["id", "title", "description"]
    )
    assert (
        score_genres(
            unseen_film_df,
            open_store(spark, str(tmp_path / "model")).read("genre_model"),
            3,
        ).count()
        == 3
    )


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_rating_predictions_beat_mean_baseline(spark, data, request):
    data_dir = request.getfixturevalue(data)
    [train_stats] = query_rows(
        data_dir,
        f"SELECT avg(rating) AS mean FROM film_work WHERE {BEFORE_CUTOFF_FILTER} AND rating > 0 AND rating <= 100",
    )
    predictions = jobs.predict_ratings(spark, data_dir).dropna().collect()
    rmse = math.sqrt(fmean((row.rating - row.predicted) ** 2 for row in predictions))
    assert rmse <= 0.95 * math.sqrt(
        fmean((row.rating - train_stats["mean"]) ** 2 for row in predictions)
    )


def test_predicts_ratings_for_all_holdout_films_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    result_df = jobs.predict_ratings(spark, awkward_dir, str(tmp_path / "model")).drop(
        "rating"
    )
    assert sorted(
        row.film_id for row in result_df.collect() if 0 <= row.predicted <= 100
    ) == sorted(get_newer_film_ids(awkward_dir))
    mask_ratings_sql = f"SELECT * REPLACE (CASE WHEN {BEFORE_CUTOFF_FILTER} THEN rating END AS rating) FROM film_work"
    masked_dir = copy_data_replacing_table(
        awkward_dir, tmp_path / "data", "film_work", mask_ratings_sql
    )
    assert_same_rows(jobs.predict_ratings(spark, masked_dir).drop("rating"), result_df)

    loaded_model = RatingModel.load(open_store(spark, str(tmp_path / "model")))
    assert_same_rows(
        loaded_model.predict(read_catalog(spark, awkward_dir)).join(
            result_df, "film_id", "left_semi"
        ),
        result_df,
    )


def split_views_by_client(data_dir: str) -> tuple[dict, dict]:
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    for row in query_rows(data_dir, load_spec("film_views")):
        if row["client_id"] is not None:
            (
                train_views
                if row["requested_at"] < TRAIN_ON_VIEWS_BEFORE
                else holdout_views
            )[row["client_id"]].add(row["film_id"])
    return train_views, holdout_views


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    recommendations = validate_and_get_rankings(
        jobs.recommend_films(spark, large_sample_dir), "client_id", "film_id"
    )
    train_views, holdout_views = split_views_by_client(large_sample_dir)
    viewer_counts = Counter(
        film_id for seen in train_views.values() for film_id in seen
    )
    popular_ids = sorted(
        viewer_counts, key=lambda film_id: (-viewer_counts[film_id], film_id)
    )
    hits = baseline_hits = 0
    assert recommendations.keys() == train_views.keys()
    for client_id, seen in train_views.items():
        assert len(recommendations[client_id]) == 10 and seen.isdisjoint(
            recommendations[client_id]
        )
        hits += not holdout_views[client_id].isdisjoint(recommendations[client_id])
        baseline_hits += not holdout_views[client_id].isdisjoint(
            [
                film_id
                for film_id in popular_ids[: len(seen) + 10]
                if film_id not in seen
            ][:10]
        )
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("best", [10, 125])
def test_recommendations_match_brute_force_top_scores(strained, awkward_dir, best):
    train_views, _ = split_views_by_client(awkward_dir)
    film_ids = {row["id"] for row in query_rows(awkward_dir, "FROM film_work")}
    popularity = Counter(
        film_id for seen in [film_ids, *train_views.values()] for film_id in seen
    )
    films_by_person = defaultdict(set)
    valid_credits_sql = (
        "FROM person_film_work WHERE person_id IN (SELECT id FROM person)"
    )
    for row in query_rows(awkward_dir, valid_credits_sql):
        films_by_person[row["person_id"]] |= {row["film_work_id"]} & film_ids

    def top_k_by_weight(weights: dict, k: int) -> dict:
        return dict(
            sorted(weights.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        )

    weights = defaultdict(Counter)
    for person_films in films_by_person.values():
        for neighbor_id, viewer_count in top_k_by_weight(
            {film_id: popularity[film_id] for film_id in person_films}, 21
        ).items():
            for film_id in person_films - {neighbor_id}:
                weights[film_id][neighbor_id] += (
                    viewer_count * 10**9 // sum(map(popularity.get, person_films))
                )
    vectors = {film_id: top_k_by_weight(weights[film_id], 20) for film_id in film_ids}

    def score_film(seen: set, film_id: str) -> float:
        contributions = [
            vectors[seen_id][film_id] / 10**9
            for seen_id in seen
            if film_id in vectors[seen_id]
        ]
        return max(
            sum(contributions) * len(contributions) / len(seen),
            32 * popularity[film_id] / popularity.total(),
        )

    expected = [
        {"client_id": client_id, "rank": rank, "score": score}
        for client_id, seen in train_views.items()
        for rank, score in enumerate(
            sorted(
                (score_film(seen, film_id) for film_id in film_ids - seen), reverse=True
            )[:best],
            1,
        )
    ]
    assert_same_rows(
        jobs.recommend_films(strained, awkward_dir, best=best).drop("film_id"), expected
    )


def test_recovers_synthetic_themes_and_saved_model_reproduces_them(spark, tmp_path):
    rng = random.Random(5)
    vocabularies = [
        [f"{stem}{n}" for n in range(10)] for stem in ("sea", "космос", "war")
    ]
    films = [
        {
            "id": film(n),
            "description": "The " + " ".join(rng.choices(vocabularies[n % 3], k=15)),
        }
        for n in range(90)
    ]
    films += [
        {"id": film(100 + n), "description": text}
        for n, text in enumerate([None, "", "the", "unique"])
    ]
    data_dir = write_tables(tmp_path / "data", film_work=films)
    result_df = jobs.description_topics(
        spark, data_dir, str(tmp_path / "model"), themes=3
    )
    tags = {row.film_id: row for row in result_df.collect()}
    for theme_index, vocabulary in enumerate(vocabularies):
        assert len({tags[film(n)].theme for n in range(theme_index, 90, 3)}) == 1
        assert set() < set(tags[film(theme_index)].theme_words) <= set(vocabulary)
    assert [tags[film(100 + n)][1:] for n in range(4)] == [(None, [], 0)] * 4

    loaded_model = ThemeModel.load(Location(spark, tmp_path / "model"))
    assert_same_rows(
        tag_films(read_table(spark, data_dir, "film_work"), loaded_model), result_df
    )


@pytest.mark.parametrize(("pairs", "shared_words"), [(1, 3), (15, 4), (260, 100)])
def test_assigns_theme_to_every_film_with_a_shared_word(
    spark, tmp_path, pairs, shared_words
):
    films = [
        {
            "id": film(n),
            "description": " ".join(f"w{n // 2}x{k}" for k in range(shared_words)),
        }
        for n in range(2 * pairs)
    ]
    tagged_df = jobs.description_topics(
        spark, write_tables(tmp_path, film_work=films)
    ).dropna()
    assert [row.known_words for row in tagged_df.collect()] == [shared_words] * len(
        films
    )


def test_unsupervised_themes_correlate_with_genres(spark, sample_dir):
    genres_by_film = get_genres_by_film(sample_dir)
    genre_counts_by_theme = defaultdict(Counter)
    for row in jobs.description_topics(spark, sample_dir).dropna().collect():
        genre_counts_by_theme[row.theme].update(genres_by_film[row.film_id])
    dominant_genre_count = sum(
        max(counts.values(), default=0) for counts in genre_counts_by_theme.values()
    )
    assert dominant_genre_count >= 2 * max(
        sum(genre_counts_by_theme.values(), Counter()).values()
    )


def test_handles_more_themes_than_distinct_descriptions(spark, awkward_dir):
    assert (
        jobs.description_topics(spark, awkward_dir).count()
        == read_table(spark, awkward_dir, "film_work").count()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.suggest_genres,
        jobs.predict_ratings,
        jobs.recommend_films,
        jobs.description_topics,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
