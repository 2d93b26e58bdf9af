"""Test that sequence packing preserves token IDs and uses a near-minimal number of sequences."""

import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinefold.llm.genetic import Island
from cinefold.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from cinefold.llm.queries import packed_sequences
from cinefold.llm.tokens import (
    ID_TYPE,
    CachingEncoder,
    default_tokenizer_file,
    tokenize_into_pieces,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_edge_case_rows, documents, load_sample_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "a",
    "é",
    "я",
    "'s",
    ".",
    ",",
    "1",
    "🎬",
]
TEXTS = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
    "".join
)


@cache
def tokenizers(name: str) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json = (
        Path(default_tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


@cache
def forgetful_encoder() -> CachingEncoder:
    return CachingEncoder(
        Path(default_tokenizer_file()).read_text(encoding="utf-8"), memory_bytes=0
    )


def reference_pieces(rows, capacity: int) -> list[dict]:
    tokenizer = tokenizers("byte_bpe_50k.json")[0]
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            metadata = {
                "doc_id": doc_id,
                "piece": index,
                "start": start,
                "length": end - start,
            }
            pieces.append(metadata | {"ids": ids[start:end].tobytes()})
    return pieces


def validate_and_count_sequences(pieces: list[dict], capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds `capacity`, and return the sequence count.

    Removes `sequence_id` and `offset` from each piece in place.
    """
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequence_id = piece.pop("sequence_id")
        assert piece.pop("offset") == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_sizes(num_bins: int) -> list[int]:
    """Generate size triplets that each fill a bin of 100 exactly, a hard case for best fit."""
    rng = random.Random(3)
    pairs = [(rng.randint(38, 49), rng.randint(25, 30)) for _ in range(num_bins)]
    return [
        size
        for first, second in pairs
        for size in (first, second, 100 - first - second)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_caching_encoder_matches_tokenizer(name, texts):
    tokenizer, encoder = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_caching_encoder_matches_tokenizer_when_cache_is_full(texts):
    tokenizer = tokenizers("byte_bpe_50k.json")[0]
    ids, offsets = forgetful_encoder().encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("as_text", [False, True])
def test_special_token_literal_in_text(spark, as_text):
    text = "hello <|endoftext|> world"
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokenizer.encode_special_tokens = as_text
    pieces = tokenize_into_pieces(
        documents(spark, [(1, text)]), default_tokenizer_file(), 64, 2, as_text
    )
    ids = np.frombuffer(pieces.first().ids, ID_TYPE).tolist()
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert (ids == [31373, 220, 50256, 995, 2]) != as_text


@pytest.mark.parametrize("seed", range(3))
def test_small_inputs_match_brute_force_optimum(spark, seed):
    sizes = make_triplet_sizes(3) + random.Random(seed).choices(range(10, 70), k=seed)

    def min_bins(remaining: list[int], loads: list[int]) -> int:
        if not remaining:
            return len(loads)
        feasible_bins = (
            n for n, load in enumerate([*loads, 0]) if load + remaining[0] <= 100
        )
        next_loads = (
            [*loads[:n], sum(loads[n : n + 1]) + remaining[0], *loads[n + 1 :]]
            for n in feasible_bins
        )
        return min(min_bins(remaining[1:], loads) for loads in next_loads)

    pieces = spark.createDataFrame(pa.table({"length": sizes}))
    assert validate_and_count_sequences(
        collect_rows(pack_pieces(pieces, 100)), 100
    ) == min_bins(sizes, [])


def test_packing_of_equal_length_pieces_is_independent_of_row_order(spark):
    rows = [
        {"doc_id": n // 2, "piece": n % 2, "length": [30, 45, 100][n % 3]}
        for n in range(60)
    ]
    first, second = (
        pack_pieces(spark.createDataFrame(pa.Table.from_pylist(ordered_rows)), 100)
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(first, second)


def test_crossover_produces_valid_packings():
    sizes = np.random.default_rng(0).integers(1, 100, 300)
    island = Island(sizes, 100, [0])
    child, donor = island.founders(2)
    for _ in range(200):
        child = island.crossover(child, donor)
        loads = np.bincount(child, sizes)
        assert loads.min() > 0 and loads.max() <= 100


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_reproducible(
    spark, strained
):
    sizes = make_triplet_sizes(60)
    best_fit_bins = Island(np.array(sizes), 100, [0]).founders(1)[0].max() + 1
    results = [
        collect_rows(
            pack_pieces(
                session.createDataFrame([(size,) for size in sizes], "length long"),
                100,
                EvolutionConfig(epochs=3, generations=300),
            )
        )
        for session in (spark, strained)
    ]
    first, second = (validate_and_count_sequences(result, 100) for result in results)
    assert first == second <= 62 < best_fit_bins


def test_edge_case_rows_round_trip(strained):
    pieces = tokenize_into_pieces(
        documents(strained, make_edge_case_rows()), default_tokenizer_file(), 64, 2
    )
    packed_df = pack_pieces(pieces, 64, EvolutionConfig(district_pieces=4))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = collect_rows(packed_df)
    for piece in packed_rows:
        assert sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
    assert validate_and_count_sequences(packed_rows, 64) == len(sequences)
    assert_same_rows(packed_rows, reference_pieces(make_edge_case_rows(), 64))


def test_empty_input(spark):
    pieces = tokenize_into_pieces(documents(spark, []), default_tokenizer_file(), 64, 2)
    assert pack_pieces(pieces, 64).collect() == []


def test_packing_plan_on_sample(spark, sample_dir):
    expected = reference_pieces(load_sample_rows(sample_dir), 1024)
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    packed_rows = collect_rows(packed_sequences(spark, sample_dir))
    assert (
        validate_and_count_sequences(packed_rows, 1024)
        <= 1.01 * sum(p["length"] for p in expected) / 1024
    )
    assert_same_rows(packed_rows, expected)
