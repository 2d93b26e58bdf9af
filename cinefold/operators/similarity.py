"""Exact similarity joins that avoid all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import is_one_edit_apart
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.ordering import add_group_row_number
from cinefold.storage.scratch import materialize

# Floating-point tolerance, so rounding in a bound cannot prune a pair exactly on the threshold.
_EPSILON = 1e-9

_SEGMENTS = 64


def _segment_blocking_keys(parts: DataFrame) -> DataFrame:
    """Split each `part` into segments, with a blocking key (`file`) hashed from the text around each.

    A part is split as if it had `length` characters. An extra character goes into the segment.
    """
    num_segments = f"least(length, {_SEGMENTS})"
    segment_bounds = parts.withColumn(
        "segment", F.expr(f"explode(sequence(0L, {num_segments} - 1))")
    ).selectExpr(
        "*",
        f"int(segment * length div {num_segments}) AS before",
        f"int(length - (segment + 1) * length div {num_segments}) AS after",
    )
    return segment_bounds.selectExpr(
        "hash",
        "xxhash64(file, segment, left(part, before), right(part, after)) AS file",
        "substring(part, before + 1, length(part) - before - after) AS part",
        "length - before - after AS length",
    )


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all row pairs that are one edit apart, as structs `a` and `b` ordered by `text_col`.

    `text_col` must be unique and non-empty. Two strings are one edit apart only if they agree
    outside one position of the shorter, so each string gets one blocking key per position, built
    from the surrounding text. Long strings are blocked by segment first, and only segments that
    share a block are split further. The work is therefore linear in string length, and the alphabet
    bounds the size of the final blocks.
    """
    lengths = F.explode(F.array(F.length(text_col), F.length(text_col) - 1)).alias(
        "length"
    )
    parts = df.select(
        F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("part"), lengths
    )
    parts = parts.filter(F.col("length") > 0).withColumn(
        "file", F.col("length").cast("long")
    )
    is_long = F.col("length") > _SEGMENTS
    short_parts = []
    while True:
        short_parts.append(parts.filter(~is_long))
        if parts.filter(is_long).isEmpty():
            break
        segments = _segment_blocking_keys(parts.filter(is_long))
        shared_blocks = segments.groupBy("file").count().filter(F.col("count") > 1)
        parts = materialize(lookup_join(segments, shared_blocks, "file", "left_semi"))

    blocks = _segment_blocking_keys(union_all(short_parts)).select(
        "file", "part", "hash"
    )
    other_blocks = blocks.toDF("file", "other_part", "other_hash")
    is_substitution = (F.length("other_part") == 1) & (
        F.col("hash") < F.col("other_hash")
    )
    is_insertion = (F.length("other_part") == 2) & F.col("other_part").contains(
        F.col("part")
    )
    block_pairs = blocks.filter(F.length("part") == 1).join(other_blocks, "file")
    candidates = block_pairs.filter(is_substitution | is_insertion).select(
        "hash", "other_hash"
    )

    rows_by_hash = df.select(
        F.xxhash64(text_col),
        F.struct(text_col, *(c for c in df.columns if c != text_col)),
    )
    pairs = candidates.distinct().join(rows_by_hash.toDF("hash", "x"), "hash")
    pairs = pairs.join(rows_by_hash.toDF("other_hash", "y"), "other_hash")
    verified = pairs.filter(
        is_one_edit_apart(F.col("x")[text_col], F.col("y")[text_col])
    )
    return verified.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    )


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    element_col: str,
    min_similarity: float,
    min_shared: int,
) -> DataFrame:
    """Return all set pairs `a` < `b` that meet the `shared` count and Jaccard `similarity` minimums.

    `df` must have one row per set and element. Uses prefix filtering: with each set ordered by
    ascending element frequency, two similar sets must share an element in their prefixes (Bayardo
    et al., "Scaling up all pairs similarity search", 2007). Only prefixes are joined, so a very
    frequent element generates no candidate pairs, though it still counts during verification.
    """
    members = df.select(
        F.col(set_col).alias("set"), F.col(element_col).alias("element")
    )
    sizes = (
        members.groupBy("set")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    enriched = lookup_join(lookup_join(members, frequencies, "element"), sizes, "set")
    ranked = add_group_row_number(
        enriched, ["set"], ["frequency", "element"], "place", sized_like=members
    )
    shared_members = materialize(
        ranked.filter(F.col("frequency") > 1).drop("frequency")
    )

    def is_in_prefix(min_overlap: Column) -> Column:
        remaining = F.col("size") - F.col("place") + 1
        return (remaining >= min_shared) & (remaining >= min_overlap - _EPSILON)

    def select_prefixes(alias: str, min_overlap_ratio: float) -> DataFrame:
        prefix = shared_members.filter(is_in_prefix(F.col("size") * min_overlap_ratio))
        return prefix.select("element", F.struct("size", "set").alias(alias))

    small_prefixes = select_prefixes("small", 2 * min_similarity / (1 + min_similarity))
    size_filter = F.col("small.size") >= F.col("large.size") * min_similarity - _EPSILON
    candidates = lookup_join(
        select_prefixes("large", min_similarity), small_prefixes, "element"
    )
    candidates = candidates.filter(
        (F.col("small") < F.col("large")) & size_filter
    ).select(
        F.col("small.set").alias("set"),
        F.col("large.set").alias("other"),
        (F.col("small.size") + F.col("large.size")).alias("sizes"),
    )

    elements = shared_members.select("set", "element")
    probes = lookup_join(candidates.distinct(), elements, "set")
    matches = lookup_join(
        probes, elements.toDF("other", "element"), ["other", "element"], "left_semi"
    )
    overlap = F.count("*")
    pairs = matches.groupBy(
        F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")
    ).agg(
        overlap.alias("shared"),
        (overlap / (F.max("sizes") - overlap)).alias("similarity"),
    )
    return pairs.filter(
        (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
    )
