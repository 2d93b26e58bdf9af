"""Tests token counts against the `tokenizers` library. All texts are synthetic."""

import os
import random
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinefold.llm.queries import token_counts
from cinefold.llm.state_scan import Transducer
from cinefold.llm.token_automata import Vocabulary
from cinefold.llm.token_counts import TokenCounter, count_tokens
from cinefold.llm.tokens import default_tokenizer_file
from tests.llm.corpora import make_edge_case_rows, documents, load_sample_rows

TEXT_FRAGMENTS = [
    *"'''  \n\t\r\x0b\x1c\x85\xa0 　stmdrevlaS1²٣.-é́я字🎬\x00",
    *("<|endoftext|>", "<|endof", "text|>", "'ll", "'re", " the", "ing", "    "),
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda texts: list(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )


@pytest.fixture(scope="module")
def vocabulary():
    with open(default_tokenizer_file(), encoding="utf-8") as file:
        return Vocabulary.parse(file.read())


@pytest.fixture(scope="module")
def cramped(vocabulary):
    """A token counter with tiny chunk, slab and table sizes, to exercise every boundary case."""
    return TokenCounter(
        vocabulary, chunk=3, chunks_per_slab=5, slot_bits=6, max_states=20
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_tokenizer_for_arbitrary_text(cramped, expected, texts):
    assert cramped.count(pa.array(texts)).tolist() == expected(texts)


def test_counts_long_words_and_repeated_patterns_across_chunks(vocabulary, expected):
    rng = random.Random(1)
    texts = [
        prefix + pattern * 20_000
        for pattern in ("x", "-", "ab", " ", "\n", "я")
        for prefix in "a="
    ]
    texts += [
        "".join(rng.choices(letters, k=60_000))
        for letters in ("ab", "etaoin", "-=*", "019")
    ]
    texts += ["".join(map(chr, rng.sample(range(0xE000, 0x32000), 20_000)))]
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == expected(texts)


@pytest.mark.parametrize("seed", range(20))
def test_compiled_merges_match_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 7:
            merges.append(pair)
            tokens.append(b"".join(pair))

    def count_bpe_tokens(word: str) -> int:
        parts = [letter.encode() for letter in word]
        while candidates := [
            (merges.index(p), pos)
            for pos, p in enumerate(pairwise(parts))
            if p in merges
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return len(parts)

    words = [
        "".join(letters) for size in range(10) for letters in product("ab", repeat=size)
    ]
    counter = TokenCounter(Vocabulary.of(merges), slot_bits=12)
    assert counter.count(pa.array(words)).tolist() == list(map(count_bpe_tokens, words))


def test_scan_is_exact_for_non_synchronizing_transducer():
    symbols = np.random.default_rng(0).integers(0, 4, 3000)
    states = list(
        accumulate(
            symbols.tolist(), lambda state, symbol: (state + symbol) % 7, initial=0
        )
    )
    transducer = Transducer(
        0, lambda state, symbol: ((state + symbol) % 7, state - 2), 10, 99, 16, 50
    )
    expected_outputs = np.array(states[:-1]) - 2
    positions = np.array([0, 0, 1, 16, 800, 801, 2999, 3000])
    assert transducer.outputs(symbols).tolist() == expected_outputs.tolist()
    assert transducer.totals(symbols, positions).tolist() == [
        expected_outputs[:pos].sum() for pos in positions
    ]


def test_edge_case_rows(strained, expected):
    rows = make_edge_case_rows() + [
        (1, "a<|endoftext|>"),
        (2, "<|endof"),
        (3, "text|>"),
    ]
    texts = [text or "" for _, text in rows]
    expected_rows = zip(
        (row[0] for row in rows),
        (len(text.encode()) for text in texts),
        expected(texts),
    )
    counts_df = count_tokens(documents(strained, rows), default_tokenizer_file())
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(
        expected_rows, key=str
    )
    assert (
        count_tokens(documents(strained, []), default_tokenizer_file()).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    tokenizer_file = os.path.join(
        os.path.dirname(default_tokenizer_file()), "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_file)


def test_sample_report_matches_reference(spark, sample_dir, expected):
    ids, texts = zip(*load_sample_rows(sample_dir))
    counts = expected(list(texts))
    expected_rows = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(ids, texts, counts)
    ]
    assert sorted(map(tuple, token_counts(spark, sample_dir).collect())) == sorted(
        expected_rows
    )
