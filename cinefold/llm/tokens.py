"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinefold.llm.batches import ColumnBatch, map_batches, sanitized_text
from cinefold.llm.corpus import document_id
from cinefold.llm.words import unflatten, flatten, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_CACHE_BYTES = 64 * 2**20
_ENTRY_OVERHEAD_BYTES = 130
_WORDS_PER_CALL = 512
_WORDS_PER_PART = 32

# Byte classes. Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
_OTHER, _SPACE, _LINE_FEED, _STOP, _LETTER, _VISIBLE = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _BYTE_CLASSES[0xC3:0xE0] = _VISIBLE
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = (
    _LETTER
)
_BYTE_CLASSES[list(b" \n.,")] = _SPACE, _LINE_FEED, _STOP, _STOP


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split it into pieces of at most `max_length` ids.

    Returns `doc_id`, a zero-based `piece` index, `start` and `length` in tokens, and `ids` as
    little-endian 32-bit integers. Only a document's first piece can be shorter than `max_length`.
    A null or empty text yields one piece containing only `eos_id`. Duplicate rows are each
    tokenized, and a null `doc_id` stays null. A special token literal inside a text is encoded as
    that token, unless `specials_as_text` is set.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnBatch:
        ids, offsets = _get_encoder(definition.value, specials_as_text).encode(
            batch["text"]
        )
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        lengths = np.where(
            piece_indices == 0,
            (doc_lengths[doc_indices] - 1) % max_length + 1,
            max_length,
        )
        piece_offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "ids": unflatten(ids, piece_offsets * ID_TYPE.itemsize),
        }

    return map_batches(
        docs.select(document_id(), sanitized_text()), tokenize_batch, _PIECES_SCHEMA
    )


class CachingEncoder:
    """Produces the same ids as the wrapped tokenizer, but caches the ids of frequent words.

    A byte-level tokenizer never merges across its pre-tokenization boundaries, so texts are split
    at the boundaries that can be detected from the bytes alone. Other tokenizer types, and texts
    that contain a special token, fall back to whole-text tokenization.
    """

    def __init__(
        self,
        definition: str,
        specials_as_text: bool = False,
        memory_bytes: int = _MAX_CACHE_BYTES,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = (
            [] if specials_as_text else [token.content for token in added_tokens]
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = is_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}
        self._room = memory_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their n + 1 offsets."""
        needs_fallback = np.full(len(texts), not self._by_word)
        for special in self._specials:
            needs_fallback |= pc.match_substring(texts, special).to_numpy(False)
        ids, offsets = self._encode_by_word(pc.if_else(needs_fallback, "", texts))
        if not needs_fallback.any():
            return ids, offsets
        encoded = np.split(ids, offsets[1:-1])
        for index in np.flatnonzero(needs_fallback):
            encoded[index] = self._tokenize([texts[index].as_py()])
        return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _find_word_boundaries(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = flatten(self._ids_of(unflatten(data, boundaries)))
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return np.frombuffer(ids, ID_TYPE), text_offsets // ID_TYPE.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, caching the first words seen, which tend to be the most frequent."""
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(False)
        ids = pa.array(list(map(self._known.get, distinct_words)), pa.large_binary())
        is_cache_miss = ids.is_null().to_numpy(False)
        if is_cache_miss.any():
            new_words = dict_encoded.dictionary.filter(is_cache_miss)
            new_ids = self._tokenize_words(new_words)
            ids = pc.replace_with_mask(ids, is_cache_miss, new_ids)
            self._room -= (
                new_words.nbytes
                + new_ids.nbytes
                + len(new_words) * _ENTRY_OVERHEAD_BYTES
            )
            if self._room >= 0:
                self._known.update(
                    zip(distinct_words[is_cache_miss], new_ids.to_numpy(False))
                )
        return ids.take(dict_encoded.indices)

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, batching words into one string where that preserves boundaries."""
        data, offsets = flatten(words)
        is_split = np.ones(len(offsets), bool)
        is_split[1:-1] = ~_find_word_boundaries(data, offsets)[offsets[1:-1] - 1]
        is_split[::_WORDS_PER_PART] = True
        parts = (
            unflatten(data, offsets[is_split])
            .view(pa.large_string())
            .to_numpy(False)
            .tolist()
        )
        batch_size = _WORDS_PER_CALL // _WORDS_PER_PART
        batches = (
            parts[start : start + batch_size]
            for start in range(0, len(parts), batch_size)
        )
        ids = np.concatenate(list(map(self._tokenize, batches)))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return unflatten(ids, token_offsets * ID_TYPE.itemsize)

    def _tokenize(self, parts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )


def is_byte_level(config: dict) -> bool:
    """Check that a tokenizer splits on the byte-level pattern and matches added tokens literally."""
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        config["normalizer"] is None
        and expected.items() <= (config["pre_tokenizer"] or {}).items()
        and all(
            token["special"]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return a mask, from the second byte on, of where the split pattern must start a word."""
    byte_classes = np.frombuffer(
        data.translate(_BYTE_CLASSES.tobytes()) + bytes([_OTHER]), np.uint8
    )
    is_visible = byte_classes >= _STOP
    is_visible_continuation = is_visible.copy()
    is_visible_continuation[offsets] = False
    current = byte_classes[1:-1]
    prev_is_visible = is_visible[:-2]
    return (
        ((current == _SPACE) & (prev_is_visible | is_visible_continuation[2:]))
        | ((current == _LINE_FEED) & prev_is_visible)
        | ((current == _STOP) & (byte_classes[:-2] == _LETTER))
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> CachingEncoder:
    """Return an encoder cached per Python worker, so later tasks reuse its word cache."""
    return CachingEncoder(definition, specials_as_text)
