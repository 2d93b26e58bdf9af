"""Test that decoding two fingerprints recovers exactly the paragraphs that differ between texts."""

import pytest
import xxhash
from pyspark.sql import functions as F

from cinefold.llm.fingerprints import (
    SUBTABLE_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from cinefold.llm.hamming import signed
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


def make_paragraphs(*seeds: int) -> str:
    return "\n".join(generate_text(seed, 6) for seed in seeds)


VERSION_PAIRS = [
    (make_paragraphs(1, 2, 3), make_paragraphs(1, 2, 3)),
    (make_paragraphs(1, 2, 3), make_paragraphs(3, 3, 1, 4)),
    (make_paragraphs(*range(5000)), make_paragraphs(*range(2, 5003))),
    (make_paragraphs(*range(700)), make_paragraphs(*range(600, 1500))),
    (" a\r\n\n\tb \n", "b\na"),
    (None, ""),
    *(
        (make_paragraphs(*range(n)), make_paragraphs(*range(n // 2, 2 * n)))
        for n in range(1, 40)
    ),
    *((text, "other") for _, text in make_edge_case_rows()),
]


def digests(text: str | None) -> set[int]:
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {signed(xxhash.xxh64_intdigest(line.encode(), 42)) for line in lines}


def compare_versions_by_id(versions_df):
    return {row.doc_id: row for row in compare_versions(versions_df, "new").collect()}


@pytest.fixture(scope="module")
def compared(spark):
    old_texts, new_texts = zip(*VERSION_PAIRS)
    return compare_versions_by_id(documents(spark, enumerate(old_texts), new=new_texts))


def test_diff_and_jaccard_similarity_are_exact(compared):
    for doc_id, versions in enumerate(VERSION_PAIRS):
        (old_hashes, new_hashes), result = map(digests, versions), compared[doc_id]
        assert sorted(result.new_changes.removed) == sorted(old_hashes - new_hashes)
        assert sorted(result.new_changes.added) == sorted(new_hashes - old_hashes)
        assert result.near_new == (
            len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
            if old_hashes | new_hashes
            else 1
        )
        assert (result.fingerprint == result.new_fingerprint) == (
            old_hashes == new_hashes
        )


def test_table_width_scales_with_diff_size_not_text_length(compared):
    assert (
        compared[2].new_changes.width == SUBTABLE_WIDTH
        and len(compared[2].fingerprint) < 2000
    )
    assert compared[3].new_changes.width >= 1400 / 3


def test_stored_fingerprints_decode_without_source_text(spark, compared, tmp_path):
    old_texts, new_texts = zip(*VERSION_PAIRS)
    documents(spark, enumerate(old_texts), new=new_texts).select(
        "doc_id",
        fingerprint(F.col("text")).alias("narrow"),
        fingerprint(F.col("text"), 4096).alias("wide"),
        fingerprint(F.col("new"), 1024).alias("new"),
    ).write.parquet(f"{tmp_path}/stored")
    stored_df = spark.read.parquet(f"{tmp_path}/stored").withColumn(
        "odd", F.lit("no fingerprint")
    )
    comparison_columns = (
        compare_fingerprints(F.col(name), F.col("new"))
        for name in ("narrow", "wide", "odd")
    )
    rows = stored_df.select("doc_id", "narrow", *comparison_columns).collect()
    for doc_id, stored_fingerprint, narrow_diff, wide_diff, invalid_diff in rows:
        (old_hashes, new_hashes), expected = (
            map(digests, VERSION_PAIRS[doc_id]),
            compared[doc_id],
        )
        assert stored_fingerprint == expected.fingerprint and invalid_diff is None
        assert (
            narrow_diff.needs_wider
            == (expected.new_changes.width > SUBTABLE_WIDTH)
            == (narrow_diff.likeness is None)
        )
        for diff in (
            [wide_diff] if narrow_diff.needs_wider else [narrow_diff, wide_diff]
        ):
            assert (set(diff.removed), set(diff.added)) == (
                old_hashes - new_hashes,
                new_hashes - old_hashes,
            )
            assert diff.likeness == expected.near_new


def test_handles_empty_input(spark):
    assert compare_versions_by_id(documents(spark, [], new=[])) == {}
