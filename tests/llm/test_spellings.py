"""Tests spelling groups against a brute-force search of single edits. All words are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

import pytest
from pyspark.sql import functions as F

from cinefold.llm.queries import latin_spellings, spelling_variants
from cinefold.llm.spellings import count_words, group_spellings, build_word_blocks
from tests.llm.corpora import make_edge_case_rows, documents, load_sample_rows


def extract_latin_words(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def count_frequent_words(words: Iterable[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    letters = ["", *set("".join(counts))]
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        edit_ops = product(range(len(word) + 1), letters, (0, 1))
        edits = {
            word[:pos] + letter + word[pos + skip :] for pos, letter, skip in edit_ops
        }
        neighbors[word] = sorted(
            edits - {word} & counts.keys(), key=lambda w: (-counts[w], w)
        )
        if neighbors[word] and counts[neighbors[word][0]] >= 2 * n:
            parents[word] = neighbors[word][0]

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def table(spark, counts: dict):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


@pytest.mark.parametrize("tile", [2, 64])
def test_dense_vocabulary_with_ties_and_large_alphabet(strained, tile):
    rng = random.Random(tile)
    words = ["".join(rng.choices("ab🎬￮", k=rng.randint(1, 7))) for _ in range(1500)]
    words += [f"ab{chr(0x4E00 + n)}ba" for n in range(70)]
    counts = {word: rng.choice([1, 2, 3, 4, 8, 50]) for word in words}
    actual = group_spellings(table(strained, counts), tile=tile).collect()
    assert sorted(map(tuple, actual)) == reference_groups(counts)


def test_variant_chains_resolve_to_root(spark):
    counts = {"a" * (5 + step): 2**step for step in range(20)} | {
        None: 4,
        "": 4,
        "aaaab": 0,
    }
    actual = group_spellings(table(spark, counts)).collect()
    assert len(actual) == 20 and {row.root for row in actual} == {"a" * 24}


def test_long_common_prefix_avoids_all_pairs_comparison(spark):
    def count_comparisons(num_words: int) -> int:
        rng = random.Random(0)
        suffixes = (
            "".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(num_words)
        )
        words_df = table(
            spark, {f"counterrevolution{suffix}": 3 for suffix in suffixes}
        )
        block_sizes_df = build_word_blocks(words_df, 16).select(
            F.size("members").alias("size")
        )
        return sum(row.size**2 for row in block_sizes_df.collect())

    assert count_comparisons(4000) < 4000 * 4 * 16


def test_edge_case_rows(strained):
    rows = make_edge_case_rows() + [(1, "ÉCLAIR Éclair éclair " * 3 + "Eclair, " * 12)]
    expected = reference_groups(
        count_frequent_words(
            word for _, text in rows for word in extract_latin_words(text)
        )
    )
    assert (
        sorted(map(tuple, latin_spellings(documents(strained, rows)).collect()))
        == expected
    )
    assert latin_spellings(documents(strained, [])).collect() == []


def test_very_long_non_latin_words(spark):
    long_word = "Я" * 100_000
    texts = [
        f"{long_word} " * 6,
        *(f"{long_word}{letter} " * 3 for letter in "абвгдежз"),
    ]
    actual = group_spellings(
        count_words(documents(spark, enumerate(texts), word=texts))
    ).collect()
    assert [(row.root, row.n_near) for row in actual] == [(long_word.lower(), 8)] * 9


def test_sample_report_matches_reference(spark, sample_dir):
    counts = count_frequent_words(
        word
        for _, text in load_sample_rows(sample_dir)
        for word in extract_latin_words(text)
    )
    actual = spelling_variants(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == reference_groups(counts)
