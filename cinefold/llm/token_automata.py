"""A byte-level BPE tokenizer compiled into two deterministic transducers.

The pre-tokenizer reads character classes and outputs word boundaries. The merge automaton reads
the bytes of those words and outputs the change in token count for each byte.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from tokenizers.pre_tokenizers import ByteLevel

from cinefold.llm.tokens import is_byte_level

# Contraction suffixes that the pre-tokenizer splits off as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The pre-tokenizer's alphabet: four character classes, plus the literals used in its rules.
_CHAR_CLASSES = (
    "letter",
    "digit",
    "other",
    "blank",
    " ",
    *sorted(set("".join(_CONTRACTIONS))),
)
_WHITESPACE_CLASSES = ("blank", " ")

# Pre-tokenizer output flags: a word starts at the current or at the previous character.
STARTS_HERE, STARTED_BEFORE = 1, 2

# Setting this flag on an input symbol resets either transducer to its start state.
WORD_START_FLAG = 512

# Non-byte symbols of the merge automaton: the first and the remaining bytes of a special token.
SPECIAL_HEAD, SPECIAL_TAIL = 256, 257


def character_kind(code_point: int) -> int:
    """Map a character to its pre-tokenizer symbol, using the Unicode tables of `tokenizers`."""
    character = chr(code_point)
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    if character in _CHAR_CLASSES:
        return _CHAR_CLASSES.index(character)
    class_matches = [
        len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1 for sample in "a1!"
    ]
    return (
        class_matches.index(True)
        if any(class_matches)
        else _CHAR_CLASSES.index("blank")
    )


def split_step(word: tuple[str, ...], symbol: int) -> tuple[tuple[str, ...], int]:
    """Apply one pre-tokenizer transition. The state holds the one or two characters of context.

    Two decisions are deferred by one character: a whitespace run loses its last character if
    non-whitespace follows, and a contraction prefix may fail to complete.
    """
    word = () if symbol & WORD_START_FLAG else word
    char_class = _CHAR_CLASSES[symbol & ~WORD_START_FLAG]
    base_class = (
        "other"
        if char_class == "'"
        else "letter" if len(char_class) == 1 and char_class != " " else char_class
    )
    new_word = (char_class if char_class == "'" else base_class,)
    if not word:
        return new_word, STARTS_HERE
    deferred_flag = STARTED_BEFORE if len(word) > 1 else 0
    if word[-1] in _WHITESPACE_CLASSES:
        if char_class in _WHITESPACE_CLASSES:
            return ("blank", char_class), 0
        return (
            ((base_class,), deferred_flag)
            if word[-1] == " "
            else (new_word, deferred_flag | STARTS_HERE)
        )
    if word[0] == "'":
        candidate = "".join((*word, char_class))
        if candidate in _CONTRACTIONS:
            return (), 0
        if any(contraction.startswith(candidate) for contraction in _CONTRACTIONS):
            return (*word, char_class), 0
        word = ("letter" if deferred_flag else "other",)
    return (
        (word, deferred_flag)
        if word == (base_class,)
        else (new_word, deferred_flag | STARTS_HERE)
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A mapping from each merged token to its `(rank, left, right)`, plus the special tokens."""

    merges: dict[bytes, tuple[int, bytes, bytes]]
    specials: tuple[bytes, ...] = ()

    @classmethod
    def parse(cls, tokenizer_json: str) -> Vocabulary:
        """Parse a `tokenizers` JSON definition, rejecting anything but plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        byte_decoder = _unicode_to_bytes()
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            not is_byte_level(config)
            or "merges" not in model
            or any(map(model.get, unsupported_options))
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        if not all(chr(code_point) in model["vocab"] for code_point in byte_decoder):
            raise ValueError("the vocabulary must hold all 256 bytes")
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls.of(
            (
                [part.translate(byte_decoder).encode("latin-1") for part in pair]
                for pair in merge_pairs
            ),
            (token["content"].encode() for token in config["added_tokens"]),
        )

    @classmethod
    def of(
        cls,
        merge_pairs: Iterable[Iterable[bytes]],
        special_tokens: Iterable[bytes] = (),
    ) -> Vocabulary:
        """Build a vocabulary from merges in training order, dropping unreachable merges."""
        vocabulary = cls({}, tuple(special_tokens))
        seen = set()
        ranks = {}
        for rank, (left, right) in enumerate(merge_pairs):
            multibyte_parts = [part for part in (left, right) if len(part) > 1]
            if left + right in seen or not seen.issuperset(multibyte_parts):
                raise ValueError(
                    "each token must be made by one merge of earlier tokens"
                )
            seen.add(left + right)
            if all(part in vocabulary.merges for part in multibyte_parts) and not any(
                ranks.get((suffix, prefix), rank)
                < min(suffix_merge_rank, prefix_merge_rank + 1, rank)
                for suffix, suffix_merge_rank in vocabulary.edge(left, -1)
                for prefix, prefix_merge_rank in vocabulary.edge(right, 0)
            ):
                vocabulary.merges[left + right], ranks[left, right] = (
                    rank,
                    left,
                    right,
                ), rank
        return vocabulary

    def edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, float]]:
        """Yield the tokens along the left (0) or right (-1) edge of a token's merge tree.

        Each is paired with the rank of the merge that consumes it, or infinity for `token` itself.
        """
        merge_rank = math.inf
        while len(token) > 1:
            yield token, merge_rank
            merge_rank, *children = self.merges[token]
            token = children[side]
        yield token, merge_rank


def _unicode_to_bytes() -> dict[int, int]:
    """Map the code point of each vocabulary character to the byte that it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = (byte for byte in range(256) if byte not in printable)
    return dict(zip(printable, printable)) | dict(enumerate(remapped, 256))


class BpeMergeAutomaton:
    """An automaton that counts the BPE tokens of a word incrementally, one byte at a time.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
    (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). So among the tokens that
    end at a given byte, exactly one can follow the last token before its start, and the new count
    is the count at that point plus one. A state consists of the last token and the partial matches:
    for each possible token start, the bytes read since, a bitset of the remaining candidate tokens,
    and the count at that start relative to the current count. Contexts that allow the same tokens
    therefore share a state.
    """

    START = (b"", ())

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokens = sorted(
            [*(bytes([byte]) for byte in range(256)), *vocabulary.merges]
        )
        # Sorting makes tokens with a common prefix contiguous, which keeps the bitsets short.
        self._spans: dict[bytes, list[int]] = {}
        for index, token in enumerate(self._tokens):
            for length in range(1, len(token) + 1):
                self._spans.setdefault(token[:length], [index, 0])[1] += 1
        self._growths = defaultdict(lambda: defaultdict(list))
        for rank, left, right in vocabulary.merges.values():
            self._growths[left][right[:1]].append((rank, right))
        self._starting_with = cache(self._starting_with)

    def step(self, state: tuple, symbol: int) -> tuple[tuple, int]:
        """Return the next state and the token count delta, which a late merge can make negative."""
        (last_token, partial_matches), code = (
            self.START if symbol & WORD_START_FLAG else state
        ), symbol & ~WORD_START_FLAG
        if code >= SPECIAL_HEAD:
            return self.START, int(code == SPECIAL_HEAD)
        byte = bytes([code])
        next_matches = [(byte, self._followers(last_token, byte), 0)]
        for prefix, candidates, count in partial_matches:
            if span := self._spans.get(prefix + byte):
                remaining = candidates >> (span[0] - self._spans[prefix][0]) & (
                    (1 << span[1]) - 1
                )
                next_matches.append((prefix + byte, remaining, count))
        for index, (prefix, candidates, count) in enumerate(next_matches):
            if candidates & 1 and self._tokens[self._spans[prefix][0]] == prefix:
                last_token, delta, next_matches[index] = (
                    prefix,
                    count + 1,
                    (prefix, candidates - 1, count),
                )
                break
        return (
            last_token,
            tuple((p, bits, count - delta) for p, bits, count in next_matches if bits),
        ), delta

    def _followers(self, token: bytes, first_byte: bytes) -> int:
        """Return a bitset of the tokens with `first_byte` that can follow `token` unmerged."""
        candidates = (1 << self._spans[first_byte][1]) - 1
        for suffix, suffix_merge_rank in self._vocabulary.edge(token, -1):
            for rank, prefix in self._growths.get(suffix, {}).get(first_byte, ()):
                if rank < suffix_merge_rank:
                    candidates &= ~self._starting_with(prefix, rank)
        return candidates

    def _starting_with(self, prefix: bytes, rank: int) -> int:
        """Return a bitset of the tokens whose first subtoken is still `prefix` at merge `rank`."""
        prefix_bit = 1 << (self._spans[prefix][0] - self._spans[prefix[:1]][0])
        merges = (
            merge for group in self._growths.get(prefix, {}).values() for merge in group
        )
        extension_bits = (
            self._starting_with(prefix + right, 0)
            for merge_rank, right in merges
            if merge_rank >= rank
        )
        return reduce(or_, extension_bits, prefix_bit)
