"""Exact token counts from a tokenizer compiled to transducers, without materializing token ids."""

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import ColumnBatch, apply_text_udf
from cinefold.llm.corpus import document_id, text_or_empty
from cinefold.llm.state_scan import Transducer
from cinefold.llm.token_automata import (
    WORD_START_FLAG,
    SPECIAL_HEAD,
    SPECIAL_TAIL,
    STARTED_BEFORE,
    STARTS_HERE,
    BpeMergeAutomaton,
    Vocabulary,
    character_kind,
    split_step,
)
from cinefold.llm.words import flatten

_NUM_CODE_POINTS = 0x110000

_parse_vocabulary = lru_cache(maxsize=1)(Vocabulary.parse)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes`, and `n_tokens` for a byte-level BPE tokenizer.

    Counts match the `tokenizers` library without BOS/EOS tokens, truncation or padding. A special
    token literal inside a text counts as one token. A null or empty text has zero bytes and zero
    tokens. Rows are counted independently with no shuffle, in time linear in the text length even
    if the text is a single word. Other edge cases are handled as described in the package
    documentation. Unsupported tokenizer types raise `ValueError` before any job runs.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary = docs.sparkSession.sparkContext.broadcast(_parse_vocabulary(definition))

    def count_batch(texts: pa.Array) -> ColumnBatch:
        return {"n_tokens": _get_token_counter(vocabulary.value).count(texts)}

    return docs.select(
        document_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        apply_text_udf(docs.sparkSession, count_batch, "n_tokens long")[
            "n_tokens"
        ].alias("n_tokens"),
    )


class TokenCounter:
    """Chains the pre-tokenization and BPE merge `Transducer`s. `limits` are passed to both."""

    def __init__(self, vocabulary: Vocabulary, **limits: int):
        self._splitter = Transducer((), split_step, **{"slot_bits": 16, **limits})
        self._merger = Transducer(
            BpeMergeAutomaton.START, BpeMergeAutomaton(vocabulary).step, **limits
        )
        self._kinds = np.full(_NUM_CODE_POINTS, -1, np.int16)
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = flatten(texts)
        symbols = np.frombuffer(data, np.uint8).astype(np.int16)
        is_char_start = symbols & 0xC0 != 0x80
        special_spans = self._special_spans(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True

        char_classes = self._kinds_of(data)
        char_classes[is_boundary[:-1][is_char_start]] |= WORD_START_FLAG
        split_flags = self._splitter.outputs(char_classes)
        is_word_start = split_flags & STARTS_HERE != 0
        is_word_start[:-1] |= split_flags[1:] & STARTED_BEFORE != 0

        symbols[is_char_start] |= is_word_start * np.int16(WORD_START_FLAG)
        for start, end in special_spans:
            symbols[start], symbols[start + 1 : end] = SPECIAL_HEAD, SPECIAL_TAIL
        return np.diff(self._merger.totals(symbols, offsets))

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not self._special.search(data):
            return []
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._special.finditer(data, *span)
        ]

    def _kinds_of(self, data: bytes) -> np.ndarray:
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        uncached = np.unique(code_points[self._kinds[code_points] < 0])
        self._kinds[uncached] = list(map(character_kind, uncached.tolist()))
        return self._kinds[code_points]


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: Vocabulary) -> TokenCounter:
    """Return a counter cached per Python worker, so later tasks reuse its compiled transitions."""
    return TokenCounter(vocabulary)
