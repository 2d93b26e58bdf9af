"""Detect and collapse periodic runs: consecutive, exact repetitions of a word sequence."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import ColumnBatch, apply_text_udf
from cinefold.llm.corpus import document_id
from cinefold.llm.suffix_classes import find_maximal_repetitions
from cinefold.llm.words import Words, unflatten, lengths_to_offsets

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "n_words long, n_dropped long, "
    "runs array<struct<start: long, length: long, period: long>>, text string"
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum number of words and periods that a run must span."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self):
        if self.min_periods < 2:
            raise ValueError("a run spans at least two periods")

    @property
    def min_repeated(self) -> int:
        """Minimum number of words in a run after its first period."""
        repeated_words = math.ceil(
            self.min_words * (self.min_periods - 1) / self.min_periods
        )
        return max(repeated_words, self.min_periods - 1)


def collapse_runs(
    docs: DataFrame, limits: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_dropped`, `runs` and the collapsed `text` for each row.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic word
    sequence, and `period` is its smallest period, which may be of any size. Runs are sorted by
    `start` (a 0-based word offset), then by period, and may overlap or nest. A word is dropped if
    it falls after the first period of any run. The remaining words are joined by single spaces.

    Null or blank text yields no runs and an empty string. Each row is processed independently and
    in full, in O(n log^2 n) time and O(n) memory for n words, with no shuffle. See the package
    documentation for other edge cases.
    """
    result = apply_text_udf(
        docs.sparkSession, partial(find_runs, limits=limits), _RESULT_SCHEMA
    )
    return docs.select(document_id(), result.alias("found")).select("doc_id", "found.*")


def max_exponent_run(runs: Column) -> Column:
    """Return the run with the highest exponent (length / period), or null if there are no runs.

    Exponents are compared exactly, and ties go to the first run.
    """

    def pick_higher_exponent(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_higher_exponent)


def find_runs(texts: pa.Array, limits: RunThresholds) -> ColumnBatch:
    """Compute the output columns of `collapse_runs` for a batch of texts."""
    words = Words.between_spaces(texts)
    text_indices = np.arange(len(texts))
    # Give each text disjoint symbols and a unique terminator so that runs cannot span texts.
    codes = words.strings().dictionary_encode().indices.to_numpy().astype(np.int64)
    symbols = np.insert(
        codes * len(texts) + words.owners, words.bounds[1:], -1 - text_indices
    )
    runs = find_maximal_repetitions(symbols, limits.min_repeated)
    min_lengths = np.maximum(limits.min_words, limits.min_periods * runs[:, 2])
    symbol_starts, lengths, periods = runs[runs[:, 1] >= min_lengths].T
    run_bounds = np.searchsorted(symbol_starts, lengths_to_offsets(words.counts + 1))
    run_text_indices = np.repeat(text_indices, np.diff(run_bounds))
    word_starts = symbol_starts - run_text_indices

    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    np.add.at(coverage_deltas, word_starts + periods, 1)
    np.add.at(coverage_deltas, word_starts + lengths, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    text_bytes, offsets = words.spaced()
    word_sizes = np.diff(offsets)
    kept_bytes = np.frombuffer(text_bytes, np.uint8)[np.repeat(keep_mask, word_sizes)]
    collapsed = unflatten(
        kept_bytes, lengths_to_offsets(word_sizes * keep_mask)[words.bounds]
    ).view(pa.large_string())

    fields = map(
        pa.array, (word_starts - words.bounds[run_text_indices], lengths, periods)
    )
    run_structs = pa.StructArray.from_arrays(list(fields), _RUN_FIELDS)
    return {
        "n_words": words.counts,
        "n_dropped": np.diff(lengths_to_offsets(~keep_mask)[words.bounds]),
        "runs": pa.ListArray.from_arrays(run_bounds.astype(np.int32), run_structs),
        "text": pc.ascii_rtrim(collapsed, " "),
    }
