"""Test that shard boundaries are optimal, groups are never split, and slots are contiguous."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import xxhash

from cinefold.llm.queries import shard_assignments
from cinefold.llm.sharding import find_minimax_boundaries, shard_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    load_sample_rows,
)


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Minimise the largest shard's size by dynamic programming over all split points."""
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split]) for split in range(end + 1)
            )
            for end, total in enumerate(prefix_sums)
        ]
    return best[-1]


def validate_and_get_shard_sizes(rows, group_col: str) -> Counter:
    """Assert that no group spans shards and slots are contiguous, and return each shard's size."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col] or ""].add(row.shard)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sizes


@pytest.mark.parametrize(
    ("groups", "shards", "key_range"),
    [(300, 7, 2**62), (200, 3, 1000), (30, 24, 2**62), (3, 5, 9)],
)
def test_boundaries_are_optimal_with_few_key_ranges_per_pass(
    spark, groups, shards, key_range
):
    rng = random.Random(groups)
    keys = sorted(rng.sample(range(key_range), groups))
    sizes = [int(rng.paretovariate(1.5) * 10) for _ in keys]
    sizes_df = (
        spark.createDataFrame(zip(keys, sizes), "key long, size long")
        .coalesce(1)
        .cache()
    )
    boundaries = find_minimax_boundaries(sizes_df, shards, stretches_per_pass=64)
    shard_sizes = Counter()
    for key, size in zip(keys, sizes):
        shard_sizes[bisect_right(boundaries, key)] += size
    assert max(shard_sizes.values()) == min_shard_capacity(sizes, shards)
    assert sorted(shard_sizes) == list(range(min(groups, shards)))


def test_large_duplicate_group_does_not_skew_other_shards(strained):
    rows = [(n, generate_text(n if n % 3 else 0, 20)) for n in range(900)]
    sizes = validate_and_get_shard_sizes(
        shard_documents(documents(strained, rows), 8).collect(), "text"
    )
    assert sizes.pop(0) == 300 * (len(generate_text(0, 20)) + 8)
    assert len(sizes) == 7 and max(sizes.values()) < 1.1 * min(sizes.values())


@pytest.mark.parametrize("isolate", [True, False])
def test_max_shard_size_is_optimal_with_oversized_groups(spark, isolate):
    text_counts = {generate_text(n, 20): 1 for n in range(200)} | {
        generate_text(0, 20): 90,
        generate_text(1, 20): 70,
    }
    rows = list(enumerate(Counter(text_counts).elements()))
    sizes = validate_and_get_shard_sizes(
        shard_documents(documents(spark, rows), 8, isolate).collect(), "text"
    )
    texts = sorted(
        text_counts, key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42)
    )
    if isolate:
        texts.sort(key=text_counts.get, reverse=True)
    group_sizes = [text_counts[text] * (len(text) + 8) for text in texts]
    assert max(sizes.values()) == min_shard_capacity(group_sizes, 8)
    if isolate:
        assert max(sizes[shard] for shard in range(2, 8)) == min_shard_capacity(
            group_sizes[2:], 6
        )


@pytest.mark.parametrize("shards", [1, 3, 24])
def test_edge_case_rows(spark, shards):
    sharded_df = shard_documents(documents(spark, make_edge_case_rows()), shards)
    num_groups = len({text or "" for _, text in make_edge_case_rows()})
    assert sorted(validate_and_get_shard_sizes(sharded_df.collect(), "text")) == list(
        range(min(shards, num_groups))
    )
    assert_same_rows(
        sharded_df.select("doc_id", "text", "size"),
        [
            {"doc_id": n, "text": t, "size": len((t or "").encode()) + 8}
            for n, t in make_edge_case_rows()
        ],
    )


def test_empty_input(spark):
    assert shard_documents(documents(spark, []), 24).collect() == []


def test_shard_assignments_on_sample(spark, sample_dir):
    rows = shard_assignments(spark, sample_dir).collect()
    sizes = validate_and_get_shard_sizes(rows, "text_crc32")
    assert sorted(row.doc_id for row in rows) == sorted(
        n for n, _ in load_sample_rows(sample_dir)
    )
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) < 1.1 * sizes.total() / 24
    )
