"""Tests that multi-index hashing finds the same pairs as a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cinefold.llm.hamming import signed
from cinefold.llm.queries import near_duplicate_groups
from cinefold.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    find_connected_components,
    documents,
    edited,
    id_sort_key,
    generate_text,
    load_sample_rows,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_components(rows) -> list[dict]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components(
        {fp for _, fp in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    min_doc_ids = {
        components[fp]: doc_id
        for doc_id, fp in sorted(fingerprints, key=lambda row: -id_sort_key(row[0]))
    }
    return [
        {
            "doc_id": doc_id,
            "fingerprint": fp,
            "component_id": min_doc_ids[components[fp]],
        }
        for doc_id, fp in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "segments", "max_bucket"),
    [(2, 2, None), (2, 2, 3), (0, 2, None), (5, 3, None)],
)
def test_close_pairs_in_dense_cluster_match_brute_force(
    strained, distance, segments, max_bucket
):
    rng = random.Random(1)
    bit_masks = [1 << position for position in (0, 5, 20, 21, 31, 32, 33, 42, 50, 63)]
    center = rng.getrandbits(64)
    fingerprints = {
        center ^ sum(rng.sample(bit_masks, rng.randint(0, 5))) for _ in range(150)
    }
    fingerprints_df = strained.createDataFrame(
        [(signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    actual = set(
        map(
            frozenset,
            find_close_pairs(fingerprints_df, distance, segments, max_bucket).collect(),
        )
    )
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    assert actual == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_deduplicates_edge_cases_and_many_near_duplicates(spark):
    rows = [
        (n, edited(generate_text(1, 600), n, 2 * n)) for n in range(120)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    expected = reference_components(rows)
    expected_signed = [
        row | {"fingerprint": signed(row["fingerprint"])} for row in expected
    ]
    assert_same_rows(find_near_duplicates(docs_df), expected_signed)
    assert sum(row["component_id"] == 0 for row in expected) > 30

    deduped_df = drop_near_duplicates(docs_df)
    # ID 1005 has two different texts, so it represents two components.
    expected_ids = sorted([*{row["component_id"] for row in expected}, 1005])
    assert (
        deduped_df.columns == docs_df.columns
        and sorted(row.doc_id for row in deduped_df.collect()) == expected_ids
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_report_matches_reference(spark, sample_dir):
    expected = reference_components(load_sample_rows(sample_dir))
    expected_hex = [
        row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected
    ]
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected_hex)
