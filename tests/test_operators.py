"""Check that the operators match brute-force results and spread hot keys across tasks."""

import random
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from cinefold import read_table
from cinefold.functions.text import parse_search_terms
from cinefold.operators.graph import connected_components, shortest_distances
from cinefold.operators.intervals import count_events_before, merge_intervals
from cinefold.operators.joins import lookup_join, join_child_tables
from cinefold.operators.ordering import (
    RangePartitionedGroupOps,
    WindowGroupOps,
    add_global_row_number,
    add_preceding_max,
    top_k,
)
from cinefold.operators.search import match_searches
from cinefold.operators.similarity import find_one_edit_pairs, find_similar_sets
from cinefold.operators.skew import hot_key_condition
from tests.brute_force import is_within_one_edit, merge_cliques
from tests.compare import assert_same_rows, collect_rows
from tests.plans import explain_plan
from tests.tables import minute


def make_skewed_df(spark, num_rows: int):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_lookup_join_allows_skew_join_against_aggregated_table(shuffling):
    df = make_skewed_df(shuffling, 60_000)
    joined_df = lookup_join(df, df.groupBy("key").count(), "key").agg(
        F.max("value"), F.sum("count")
    )
    assert joined_df.collect()[0][1] == 20_000**2 + 40_000
    assert "skew=true" in explain_plan(joined_df)


def test_join_child_tables_allows_skew_join_on_hot_parent_key(shuffling):
    parents_df = shuffling.range(-1, 10).toDF("key")
    joined_df = join_child_tables(parents_df, "key", make_skewed_df(shuffling, 60_000))
    totals_df = joined_df.agg(F.count("*"), F.count("value"), F.max("value"))
    assert totals_df.collect()[0][:2] == (20_010, 20_006)
    assert "skew=true" in explain_plan(totals_df)


def test_hot_key_condition_matches_only_oversized_groups(spark):
    df = make_skewed_df(spark, 600_000)
    assert df.filter(hot_key_condition(df, ["key"])).count() == 200_000
    assert hot_key_condition(make_skewed_df(spark, 60_000), ["key"]) is None


@pytest.mark.parametrize("strategy", [WindowGroupOps, RangePartitionedGroupOps])
def test_ordered_group_ops_match_python_reference(strained, strategy):
    rng = random.Random(1)
    data = [
        (rng.choice([None, "hot", "hot", "hot", "rare"]), at, rng.randrange(9))
        for at in range(200)
    ]
    df = strained.createDataFrame(data, "key string, at int, value int")
    group_ops = strategy(["key"])
    df = df.withColumn("odd", F.when(F.col("value") % 2 == 1, F.col("value")))
    order_by = [F.desc("at")]
    result_df = group_ops.number(df, order_by, "place")
    result_df = group_ops.running_sum(
        group_ops.previous(result_df, order_by, "odd", "before"),
        order_by,
        "value",
        "sum",
    )
    distinct_odds_by_key = dict(
        group_ops.sorted_list(df, "odd", distinct=True).collect()
    )
    values_by_key = dict(group_ops.sorted_list(df, "value", distinct=False).collect())
    result_rows = result_df.collect()
    for key in (None, "hot", "rare"):
        group_rows = sorted(
            (row for row in result_rows if row.key == key), key=lambda row: -row.at
        )
        assert [row.place for row in group_rows] == list(
            range(1, sum(k == key for k, _, _ in data) + 1)
        )
        assert [row.before for row in group_rows] == [
            None,
            *(row.odd for row in group_rows[:-1]),
        ]
        assert [row.sum for row in group_rows] == list(
            accumulate(row.value for row in group_rows)
        )
        assert values_by_key[key] == sorted(row.value for row in group_rows)
        assert distinct_odds_by_key[key] == sorted(
            {row.odd for row in group_rows} - {None}
        )


def test_global_row_number_spans_partitions(strained):
    numbered_df, row_count = add_global_row_number(strained.range(1000), [F.desc("id")])
    assert row_count == 1000 and len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter(F.col("position") == 1000 - F.col("id")).count() == 1000


def test_preceding_max_carries_across_partitions(strained):
    df = strained.range(300).withColumn("value", -F.abs(F.col("id") - 50))
    rows = add_preceding_max(df, ["id"], "value", "best").orderBy("id").collect()
    assert [row.best for row in rows] == [
        None,
        *accumulate((row.value for row in rows[:-1]), max),
    ]


@pytest.mark.parametrize("k", [3, 500, 1500])
def test_top_k(spark, k):
    df = spark.range(6000, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_k(df, ["key"], [F.desc("id")], k)
    assert {(row.id, row.rank) for row in top_df.collect()} == {
        (5999 - i, i // 2 + 1) for i in range(2 * k)
    }
    assert ("Partial" in explain_plan(top_df)) == (k <= 1000)


@pytest.mark.parametrize(
    ("box", "terms"),
    [
        (None, []),
        (" \t", []),
        ("ёл ЁЛ b", ["B", "ЁЛ"]),
        ("\"a b\" 'c  d' e", ["A B", "C  D", "E"]),
        ('"a b', ['"A', "B"]),
        ('x"a b" "a b"x', ['"A', 'B"', 'B"X', 'X"A']),
        ("'it's here' d'", ["D'", "IT'S HERE"]),
        ('"" %_\\', ["%_\\"]),
    ],
)
def test_parse_search_terms(spark, box, terms):
    assert (
        sorted(
            spark.range(1)
            .select(parse_search_terms(F.lit(box).cast("string")))
            .first()[0]
        )
        == terms
    )


def test_chunked_search_matches_single_scan(spark, awkward_dir):
    films_df, searches_df = (
        read_table(spark, awkward_dir, name) for name in ("film_work", "admin_searches")
    )
    fields = ["title", "description", "id"]
    single_scan_df = match_searches(films_df, searches_df, fields, ["id"])
    chunked_df = match_searches(films_df, searches_df, fields, ["id"], chunk_bytes=2000)
    assert "Union" in explain_plan(chunked_df) and "Exchange" not in explain_plan(
        single_scan_df
    ) + explain_plan(chunked_df)
    assert_same_rows(chunked_df, single_scan_df)


def test_many_searches_including_a_long_query_use_single_scan(spark, small_dir):
    queries = ["alpha", "x" * 2000, *(f"word{i}" for i in range(600))]
    searches_df = spark.createDataFrame(
        list(enumerate(queries)), "search_id long, q string"
    )
    films_df = read_table(spark, small_dir, "film_work")
    matches_df = match_searches(
        films_df, searches_df, ["title", "description"], ["title"]
    )
    assert explain_plan(matches_df, "simple").count(
        "Scan"
    ) == 1 and matches_df.collect() == [(0, "Alpha")]
    blank_matches_df = match_searches(
        films_df, searches_df.withColumn("q", F.lit(" ")), ["description"], ["title"]
    )
    assert "description" not in explain_plan(blank_matches_df)


def test_search_scans_full_text_and_terms_do_not_span_fields(spark):
    df = spark.createDataFrame(
        [("1", "red", "fox " + "-" * 70_000 + " tail")], "id string, a string, b string"
    )
    queries = ["red tail", "redfox", '"red fox"', "redxfox", "-" * 2000]
    searches_df = spark.createDataFrame(
        list(enumerate(queries)), "search_id long, q string"
    )
    assert {
        row.search_id
        for row in match_searches(df, searches_df.limit(4), ["a", "b"], []).collect()
    } == {0}
    assert {
        row.search_id
        for row in match_searches(df, searches_df, ["a", "b"], []).collect()
    } == {0, 4}


def test_one_edit_pairs_match_brute_force(spark):
    rng = random.Random(2)
    texts = sorted(
        {"".join(rng.choices("aб🎬", k=rng.randint(1, 6))) for _ in range(250)}
    )
    pairs_df = find_one_edit_pairs(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    expected = [pair for pair in combinations(texts, 2) if is_within_one_edit(*pair)]
    assert sorted((row.a.text, row.b.text) for row in pairs_df.collect()) == expected


def test_one_edit_pairs_handle_very_long_texts(spark):
    repeated = "a" * 100_000
    mixed = "".join(random.Random(4).choices("abc", k=100_000))
    texts = [
        repeated,
        repeated + "a",
        repeated[:-1] + "b",
        repeated[:-2] + "cc",
        mixed,
        mixed[:777] + mixed[778:],
    ]
    texts += [
        mixed[:64],
        mixed[:65],
        mixed[:30] + "x" + mixed[31:65],
        mixed[:4096],
        mixed[:4097],
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    pairs = find_one_edit_pairs(df, "text").select("a.number", "b.number").collect()
    assert sorted(map(sorted, pairs)) == [
        [0, 1],
        [0, 2],
        [4, 5],
        [6, 7],
        [7, 8],
        [9, 10],
    ]


@pytest.mark.parametrize(("threshold", "least"), [(0.5, 3), (0.3, 1), (0.7, 2)])
def test_similar_sets_match_brute_force(spark, threshold, least):
    rng = random.Random(3)
    sets = {
        owner: {0, *rng.sample(range(14), rng.randint(0, 10))} for owner in range(70)
    }
    df = spark.createDataFrame(
        [(o, e) for o in sets for e in sets[o]], "owner int, element int"
    )
    scored_pairs = [
        {
            "a": a,
            "b": b,
            "shared": len(sets[a] & sets[b]),
            "similarity": len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        }
        for a, b in combinations(sets, 2)
    ]
    expected = [
        pair
        for pair in scored_pairs
        if pair["shared"] >= least and pair["similarity"] >= threshold
    ]
    assert_same_rows(
        find_similar_sets(df, "owner", "element", threshold, least), expected
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = list(pairwise(range(1000))) + [(2000, leaf) for leaf in range(2001, 2300)]
    edges += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(220)]
    components = {}
    for row in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        components.setdefault(row.component, set()).add(row.node)
    expected = merge_cliques({node for edge in edges for node in edge}, edges)
    assert set(map(frozenset, components.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.mark.parametrize("prune_above", [0, 1000])
def test_shortest_distances_from_both_ends_of_chain(spark, prune_above):
    chain = [
        (member, group) for group in range(14) for member in (group, group + 1)
    ] + [(50, 50)]
    memberships_df = spark.createDataFrame(chain, "member int, group int")
    distances_df = shortest_distances(
        memberships_df, memberships_df.filter(F.col("member").isin(0, 14)), prune_above
    )
    expected = [
        {"member": m, "distance": min(m, 14 - m), "nearest": 0 if m <= 7 else 14}
        for m in range(15)
    ]
    assert_same_rows(distances_df, expected)


def test_merge_intervals_max_gap_is_inclusive(spark):
    intervals = [(0, 100), (10, 20), (130, 140), (170.001, 171)]
    df = spark.createDataFrame(
        [("k", minute(start), minute(end), 1) for start, end in intervals],
        ["key", "start", "end", "n"],
    )
    merged = collect_rows(
        merge_intervals(df, ["key"], "start", "end", timedelta(minutes=30)).orderBy(
            "start"
        )
    )
    assert [(row["start"], row["end"], row["n"]) for row in merged] == [
        (minute(0), minute(140), 3),
        (minute(170.001), minute(171), 1),
    ]


def test_count_events_before_excludes_equal_timestamps(spark):
    events_df = spark.createDataFrame(
        [("k", 1), ("k", 2), ("k", 2), ("other", 0)], "key string, at int"
    )
    cutoffs_df = spark.createDataFrame(
        [("k", at) for at in (1, 2, 3)], "key string, at int"
    )
    assert {
        row.at: row.n
        for row in count_events_before(
            cutoffs_df, events_df, ["key"], "at", "n"
        ).collect()
    } == {1: 0, 2: 1, 3: 3}
