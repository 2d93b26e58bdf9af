"""Scan and shuffle tests for building the inverted index."""

import pytest

from cinefold import tune_session
from cinefold.operators.skew import GROUP_LIMIT_SETTING
from cinefold.plans.relevance.jobs import search_term_index
from cinefold.plans.relevance.terms import INDEX_KEY, INDEXED_FIELDS, build_term_index
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, query_rows
from tests.plans import count_scanned_rows


def build_title_index(spark, *films: tuple):
    null_field_exprs = (
        f"string(NULL) AS {field}" for field in INDEXED_FIELDS if field != "title"
    )
    documents_df = spark.createDataFrame(films, "id string, title string").selectExpr(
        "*", *null_field_exprs
    )
    return build_term_index(documents_df)


@pytest.mark.parametrize("group_limit", ["50", "100000"])
def test_postings_are_shuffled_once(spark, quiet_dir, shuffles, group_limit):
    session = tune_session(spark.newSession(), {GROUP_LIMIT_SETTING: group_limit})
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    index_df = search_term_index(session, quiet_dir)
    assert_same_rows(index_df, query_rows(quiet_dir, load_spec("search_term_index")))
    assert sum("positions" in shuffle.columns for shuffle in shuffles) == 1


def test_sort_scans_one_row_per_field_not_per_term(spark):
    index_df = build_title_index(spark, ("f", " ".join(f"word{n}" for n in range(200))))
    assert index_df.count() == 200
    assert 0 < count_scanned_rows(index_df) <= 2 * len(INDEXED_FIELDS)


def test_handles_null_ids_duplicate_films_and_text_without_terms(spark):
    films = [
        ("f", "b A b"),
        ("f", "b A b"),
        (None, "a"),
        ("g", None),
        ("h", ""),
        ("i", "?!"),
    ]
    assert list(
        map(tuple, build_title_index(spark, *films).orderBy(*INDEX_KEY).collect())
    ) == [
        ("title", "a", None, [1], 3),
        ("title", "a", "f", [2], 3),
        ("title", "a", "f", [2], 3),
        ("title", "b", "f", [1, 3], 2),
        ("title", "b", "f", [1, 3], 2),
    ]
