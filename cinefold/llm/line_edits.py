"""Column expressions that check whether two lines are within a word-level edit distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.arrays import bind_once

# Each word is encoded as one character from the Unicode supplementary planes, which have no gaps.
_FIRST_SYMBOL = 0x10000
_SYMBOLS = 0x100000
_SYMBOL_BYTES = 4

_LONG_LINE_WORDS = 2048
_CHUNK_WORDS = 128
_ANCHOR_WORDS = 4
_GRAM_WORDS = 3


def encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one UTF-8 character, so that `levenshtein` counts word edits."""

    def to_hex_code_point(word: Column) -> Column:
        return F.lpad(
            F.hex(_FIRST_SYMBOL + F.pmod(F.hash(word), F.lit(_SYMBOLS))), 8, "0"
        )

    return F.decode(
        F.unhex(F.array_join(F.transform(words, to_hex_code_point), "")), "UTF-32"
    ).cast("binary")


def word_count(encoded: Column) -> Column:
    """Return the number of words in an encoded line."""
    return (F.octet_length(encoded) / _SYMBOL_BYTES).cast("int")


def is_within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether two encoded lines are at most `max_edits` word edits apart.

    The exact edit distance takes quadratic time. For long lines it is computed only when the cheap
    lower and upper bounds are both inconclusive.
    """
    exact_check = (
        F.call_function("levenshtein", a.cast("string"), b.cast("string"), max_edits)
        >= 0
    )
    return (
        F.when(word_count(a) <= _LONG_LINE_WORDS, exact_check)
        .when(
            F.size(F.array_except(_hash_ngrams(a), _hash_ngrams(b)))
            > _GRAM_WORDS * max_edits,
            False,
        )
        .otherwise((_chunked_edit_upper_bound(a, b) <= max_edits) | exact_check)
    )


def _words(encoded: Column, start: Column, end: Column) -> Column:
    byte_offset = _SYMBOL_BYTES * start
    byte_length = _SYMBOL_BYTES * (end - start)
    return F.substring(encoded, byte_offset + 1, byte_length).cast("string")


def _hash_ngrams(encoded: Column) -> Column:
    starts = F.sequence(
        F.lit(0), F.greatest(word_count(encoded) - _GRAM_WORDS, F.lit(0))
    )
    return F.transform(
        starts, lambda start: F.xxhash64(_words(encoded, start, start + _GRAM_WORDS))
    )


def _chunked_edit_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the edit distance by summing the distances of aligned chunks.

    `a` is split at fixed intervals, and `b` is split where the same anchor words occur.
    """

    def make_state(a_pos: Column, b_pos: Column, edits: Column) -> Column:
        return F.struct(a_pos.alias("a"), b_pos.alias("b"), edits.alias("edits"))

    def count_edits_up_to(acc: Column, a_pos: Column, b_pos: Column) -> Column:
        return acc.edits + F.levenshtein(
            _words(a, acc.a, a_pos), _words(b, acc.b, b_pos)
        )

    def align_chunk(acc: Column, a_pos: Column) -> Column:
        def advance(b_pos: Column) -> Column:
            next_state = make_state(a_pos, b_pos, count_edits_up_to(acc, a_pos, b_pos))
            return F.when(b_pos >= acc.b, next_state).otherwise(acc)

        anchor = _words(a, a_pos, a_pos + _ANCHOR_WORDS)
        expected_pos = acc.b + a_pos - acc.a
        found_pos = acc.b + F.instr(_words(b, acc.b, word_count(b)), anchor) - 1
        is_aligned = _words(b, expected_pos, expected_pos + _ANCHOR_WORDS) == anchor
        return bind_once(F.when(is_aligned, expected_pos).otherwise(found_pos), advance)

    zero = F.lit(0)
    return F.aggregate(
        F.sequence(zero, word_count(a) - _ANCHOR_WORDS, F.lit(_CHUNK_WORDS)),
        make_state(zero, zero, zero),
        align_chunk,
        lambda acc: count_edits_up_to(acc, word_count(a), word_count(b)),
    )
