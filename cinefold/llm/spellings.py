"""Group the spelling variants in a corpus under their canonical forms.

Words are compared in dense tiles, with blocking to limit the candidate pairs. A block holds words
that are identical outside one window of positions, which is true of two words whose single edit
falls in that window. Windows start as the two halves of a word, and the window of an oversized
block is halved again. No pair is missed, and the cost per word stays roughly constant as the
vocabulary grows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.batches import map_batches
from cinefold.llm.corpus import (
    materialize_with_shuffle_cleanup,
    tune_for_corpus,
    text_or_empty,
)
from cinefold.llm.edit_tiles import compare_blocks
from cinefold.operators.joins import lookup_join, union_all
from cinefold.storage.scratch import LoopState

WORD_PATTERN = r"[\p{L}\p{M}]+"

_BLOCKING_KEY = ["length", "low", "high", "outside"]
_MATCHES_SCHEMA = "word string, n_near long, best struct<rarity: long, word: string>"


def count_words(
    docs: DataFrame,
    pattern: str = WORD_PATTERN,
    case_fold: Callable[[Column], Column] = F.lower,
    min_length: int = 5,
    min_count: int = 3,
) -> DataFrame:
    """Return each `word` of at least `min_length` code points that occurs `n >= min_count` times.

    Words are the matches of `pattern`, normalized with `case_fold`. Null texts have no words, and
    all rows are counted, including duplicates. Only the `text` column is read.
    """
    tune_for_corpus(docs.sparkSession)
    matches = F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0))
    words = docs.select(matches.alias("word")).select(
        case_fold(F.col("word")).alias("word")
    )
    words = words.filter(F.length("word") >= max(min_length, 1))
    return (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_spellings(
    word_counts: DataFrame, dominance: float = 2, tile: int = 64
) -> DataFrame:
    """Return each distinct `word` with its count `n`, `form`, `root`, `n_near` and `form_n`.

    Two words are neighbours if their Levenshtein distance over code points is 1; `n_near` is a
    word's number of neighbours. `form` is its most frequent neighbour, with ties going to the
    smallest in code-point order, provided that `form_n >= dominance * n`; otherwise both are null.
    `root` is the end of the chain of `form` links, which may be the word itself.

    `word_counts` has the schema returned by `count_words`. Null words, empty words and counts
    below 1 are dropped, and empty input gives an empty result. `tile` is the side length of a dense
    comparison tile and the size above which a block is split; it never affects the result.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    valid_counts = word_counts.filter((F.length("word") > 0) & (F.col("n") > 0))
    words = materialize_with_shuffle_cleanup(
        valid_counts.select("word", F.col("n").cast("long"))
    )
    matches = map_batches(
        build_word_blocks(words, tile),
        partial(compare_blocks, tile=tile),
        _MATCHES_SCHEMA,
    )
    neighbour_stats = matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    best_count = -F.col("best.rarity")
    is_variant = best_count >= dominance * F.col("n")
    word_forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(is_variant, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, best_count).alias("form_n"),
    )
    word_forms = materialize_with_shuffle_cleanup(word_forms)
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def build_word_blocks(words: DataFrame, tile: int) -> DataFrame:
    """Return the blocks of at least two words, with `members` sorted by descending frequency.

    Each word is blocked at its own `length`, and at that length plus one as the shorter word of a
    pair. A block has either at most `tile` members, or a single-position window and therefore at
    most one member per letter.
    """
    word_length = F.length("word")
    entries = words.withColumn(
        "length", F.explode(F.array(word_length, word_length + 1))
    )
    entries = entries.withColumns({"low": F.lit(0), "high": F.col("length")})
    needs_split = (F.col("count") > tile) & (F.col("high") - F.col("low") > 1)
    final_entries = []
    while not final_entries or not entries.isEmpty():
        split_entries = _split_windows(entries)
        block_sizes = (
            split_entries.groupBy(*_BLOCKING_KEY).count().filter(F.col("count") > 1)
        )
        sized_entries = materialize_with_shuffle_cleanup(
            lookup_join(split_entries, block_sizes, _BLOCKING_KEY)
        )
        final_entries.append(sized_entries.filter(~needs_split))
        entries = sized_entries.filter(needs_split)
    member = F.struct((-F.col("n")).alias("rarity"), "word")
    members = F.sort_array(F.collect_list(member)).alias("members")
    blocks = (
        union_all(final_entries)
        .groupBy(*_BLOCKING_KEY)
        .agg(members, F.max(word_length).alias("top"))
    )
    return blocks.filter(F.col("top") == F.col("length")).select(
        "length", "low", "high", "members"
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Explode each entry into the halves of its window, hashing the text `outside` each half."""
    low, high = F.col("low"), F.col("high")
    middle = F.shiftright(low + high, 1)
    halves = (
        F.struct(a.alias("low"), b.alias("high"))
        for a, b in ((low, middle), (middle, high))
    )
    split_entries = entries.select(
        "word", "n", "length", F.inline(F.array(*halves))
    ).filter(low < high)
    prefix_and_suffix = F.left("word", low), F.right("word", F.col("length") - high)
    return split_entries.withColumn("outside", F.xxhash64(*prefix_and_suffix))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping, doubling the hops per pass."""
    state = LoopState()
    links = word_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        two_hop_links = state.advance(
            lookup_join(links, links.toDF("root", "further"), "root", "left")
        )
        links = two_hop_links.select(
            "word", F.coalesce("further", "root").alias("root")
        )
        if two_hop_links.filter(F.col("further").isNotNull()).isEmpty():
            return links
