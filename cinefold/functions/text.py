"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Matches a quoted phrase followed by whitespace or end of input (group 2), or else a
# whitespace-delimited token (group 3).
_SEARCH_TERM_PATTERN = r"""(?sU)(["'])(.*?)\1(?=\s|\z)|(\S+)"""


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_uuid(text: Column, any_case: bool = False) -> Column:
    """Check whether the string is a hyphenated UUID, in lower case unless `any_case` is set."""
    return is_full_match(text, ("(?i)" if any_case else "") + UUID_PATTERN)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def normalize_name(text: Column) -> Column:
    """Normalize a name or title for comparison: lowercase, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null gives an empty array."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    return F.transform(tokens, lambda token: F.lower(token))


def parse_search_terms(query: Column) -> Column:
    """Parse a search query into distinct uppercase terms: words and quoted phrases."""
    text = F.upper(F.coalesce(query, F.lit("")))
    phrases, tokens = (
        F.regexp_extract_all(text, F.lit(_SEARCH_TERM_PATTERN), group)
        for group in (2, 3)
    )
    return F.array_remove(F.array_union(phrases, tokens), "")


def is_one_edit_apart(first: Column, second: Column) -> Column:
    """Check whether two strings differ by exactly one insertion, deletion or substitution.

    The common prefix is found by binary search, because `levenshtein` takes quadratic time.
    """
    lengths = F.length(first), F.length(second)

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        next_len = prefix_len + F.pow(2, exponent).cast("int")
        prefix_matches = (next_len <= F.least(*lengths)) & second.startswith(
            F.left(first, next_len)
        )
        return F.when(prefix_matches, next_len).otherwise(prefix_len)

    def suffix_matches(prefix_len: Column) -> Column:
        return second.endswith(F.right(first, F.greatest(*lengths) - prefix_len - 1))

    exponents = F.sequence(F.log2(lengths[0] + 1).cast("int"), F.lit(0))
    is_candidate = (first != second) & (F.abs(lengths[0] - lengths[1]) <= 1)
    return is_candidate & F.aggregate(
        exponents, F.lit(0), extend_prefix, suffix_matches
    )
