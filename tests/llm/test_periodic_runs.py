"""Test periodic run detection against a brute-force reference. Inline test data is synthetic."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm.periodic_runs import RunThresholds, collapse_runs, find_runs
from cinefold.llm.queries import periodic_runs, run_summary
from tests.llm.corpora import make_edge_case_rows, documents, load_sample_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], limits: RunThresholds = RunThresholds()
) -> list[tuple[int, int, int]]:
    word_ids = {word: index for index, word in enumerate(words)}
    codes = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // limits.min_periods + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long_enough = lengths >= max(limits.min_words, limits.min_periods * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, q) for span, q in periods.items()), key=lambda run: (run[0], run[2])
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def reference_summary(doc_id: int | None, words: list[str]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), collapsed(words, runs)
    return (
        doc_id,
        len(runs),
        *top_run_fields,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def assert_matches_reference(texts: list[str], limits: RunThresholds) -> None:
    actual = find_runs(pa.array(texts), limits)
    for text, runs, collapsed_text in zip(
        texts, actual["runs"].to_pylist(), actual["text"].to_pylist()
    ):
        expected = reference_runs(split_words(text), limits)
        assert [tuple(run.values()) for run in runs] == expected
        assert collapsed_text == collapsed(split_words(text), expected)


REPEATED_PATTERNS = st.lists(
    st.builds(str.__mul__, st.text("abc", max_size=5), st.integers(1, 7)), max_size=6
)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(REPEATED_PATTERNS.map("".join).map(" ".join), min_size=1, max_size=4),
    st.builds(RunThresholds, st.integers(1, 9), st.integers(2, 5)),
)
def test_finds_all_runs_with_their_smallest_period(texts, limits):
    assert_matches_reference(texts, limits)


def test_nested_runs_and_large_equivalence_classes():
    fibonacci, rng = ["a", "ab"], random.Random(0)
    while len(fibonacci[-1]) < 4000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        fibonacci[-1],
        (("a" * 7 + "b") * 5 + "c") * 90,
        "a" * 2500 + "b" + "a" * 2600,
    ]
    texts.append("".join(rng.choices("ab", k=6000)))
    for limits in (RunThresholds(), RunThresholds(2, 2)):
        assert_matches_reference([" ".join(text) for text in texts], limits)


def test_very_long_run_is_fully_collapsed():
    actual = find_runs(
        pa.array(["go " * 200_000 + "stop " + "go " * 200_001]), RunThresholds()
    )
    assert actual["text"].to_pylist() == ["go stop go"]


def test_worked_example(spark):
    text = (
        "so ha ha\tha ha ha ha\n and tick tock tick tock tick tock tick tock tick Tock"
    )
    [row] = collapse_runs(documents(spark, [(1, text)])).collect()
    assert tuple(row) == (1, 18, 12, [(1, 6, 1), (8, 9, 2)], "so ha and tick tock Tock")


def test_edge_case_rows_and_ties(strained):
    rows = make_edge_case_rows() + [
        (1, "a b " * 6 + "c " * 6 + "d " * 6),
        (2, "\xa0 " * 6),
    ]
    expected = [reference_summary(doc_id, split_words(text)) for doc_id, text in rows]
    actual = run_summary(documents(strained, rows)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert run_summary(documents(strained, [])).collect() == []


def test_rejects_min_periods_below_two():
    with pytest.raises(ValueError):
        RunThresholds(min_periods=1)


def test_report_on_sample(spark, sample_dir):
    expected = {
        reference_summary(doc_id, split_words(text))
        for doc_id, text in load_sample_rows(sample_dir)
    }
    assert set(map(tuple, periodic_runs(spark, sample_dir).collect())) == expected
