"""Tests Lempel-Ziv substring deduplication against a brute-force sliding-window comparison."""

import hashlib
import random

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm.lempel_ziv import find_long_factors
from cinefold.llm.queries import repeated_passages
from cinefold.llm.substrings import dedupe_substrings
from cinefold.specs import load_spec
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    edited,
    id_sort_key,
    generate_text,
    load_sample_rows,
)

WORDS = st.lists(st.sampled_from("ab"), max_size=25)


def sliding_windows(words: list, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def reference_substring_dedup(rows, window_size: int) -> list[dict]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(tokenized, key=lambda row: -id_sort_key(row[0])):
        first_doc_by_window |= dict.fromkeys(
            map(hash, sliding_windows(words, window_size)), id_sort_key(doc_id)
        )
    results = []
    for doc_id, words in tokenized:
        first_docs = (
            first_doc_by_window[hash(window)]
            for window in sliding_windows(words, window_size)
        )
        duplicate_starts = (
            start
            for start, first_doc in enumerate(first_docs)
            if first_doc < id_sort_key(doc_id)
        )
        removed = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).decode()
        results.append(
            dict(
                doc_id=doc_id,
                n_words=len(words),
                n_removed=len(removed),
                text=deduped_text,
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 6))
def test_long_factors_cover_every_long_match(words, references, size):
    reference_windows = {
        window
        for reference in references
        for window in sliding_windows(reference, size)
    }
    match_starts = [
        start
        for start, window in enumerate(sliding_windows(words, size))
        if window in reference_windows
    ]
    factors = find_long_factors(words, references, size)
    assert {pos for factor in factors for pos in range(factor.start, factor.end)} == {
        pos for start in match_starts for pos in range(start, start + size)
    }
    for start, end, reference, offset in factors:
        assert words[start:end] == references[reference][offset : offset + end - start]


def test_finds_match_across_factor_boundary():
    assert find_long_factors(list("abcdef"), [list("abcd"), list("bcdef")], 5) == [
        (1, 6, 1, 0)
    ]


@pytest.mark.parametrize("max_rivals", [1, 8, 1000])
def test_deduplicates_texts_with_tiny_vocabulary(strained, max_rivals):
    rng = random.Random(max_rivals)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 700)))) for n in range(30)]
    deduped_df = dedupe_substrings(documents(strained, rows), 14, max_rivals)
    assert_same_rows(deduped_df.drop("spans"), reference_substring_dedup(rows, 14))


def test_deduplicates_edge_cases_copies_and_shared_passage(spark):
    passage = generate_text(1, 70)
    original = generate_text(2, 900)
    rows = [
        (n, f"{generate_text(n + 10, n)}\t{passage}\n{generate_text(n + 200, 40)}")
        for n in range(60)
    ]
    rows += [(100, original), (101, edited(original, 49, 100, 600)), (102, original)]
    rows += make_edge_case_rows()
    actual = collect_rows(dedupe_substrings(documents(spark, rows)))
    spans = {
        row["doc_id"]: [tuple(span.values()) for span in row.pop("spans")]
        for row in actual
    }
    assert_same_rows(actual, reference_substring_dedup(rows, 50))
    assert spans[101] == [
        (50, 100, 100, 50),
        (101, 600, 100, 101),
        (601, 900, 100, 601),
    ]
    assert spans[102] == [(0, 900, 100, 0)]


def test_empty_input(spark):
    assert dedupe_substrings(documents(spark, [])).collect() == []


def test_sample_report_and_sql_spec_match_reference(spark, sample_dir):
    expected = reference_substring_dedup(load_sample_rows(sample_dir), 50)
    for row in expected:
        row["kept_sha256"] = hashlib.sha256(row.pop("text").encode()).hexdigest()
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        spec_rows = (
            conn.sql(load_spec("repeated_passages")).to_arrow_table().to_pylist()
        )
    assert_same_rows(spec_rows, expected)
