"""Line SimHashes and candidate pair generation by pigeonhole blocking.

In a standard SimHash, changing a fifth of the words flips a fifth of the bits in every block. Only
blocks of about six bits would still match, and those are too short to be selective. Here, each word
n-gram instead contributes to a single 32-bit block, with a heavy-tailed weight derived from its
hash. An edit then changes only the blocks in which it affects a heavily weighted n-gram, and the
others stay equal. Long n-grams get higher weights because they are rarer.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.corpus import materialize_with_shuffle_cleanup
from cinefold.operators.joins import lookup_join
from cinefold.operators.sieve import bloom_filter_rows

BLOCK_BITS = 32

_MAX_GRAM_WORDS = 3
_MAX_AFFECTED_GRAM_RATIO = 0.6
_LINE_COLUMNS = ["copies", "digest", "size", "parity"]

# Up to this bucket size, comparing all sizes and parities pairwise is cheaper than reading words.
_SCREENED_LINES = 2048


@dataclass(frozen=True)
class LineLikeness:
    """Similarity threshold and search settings for near-duplicate line detection.

    Similarity is 1 - word edit distance / word count of the longer line. More `blocks` improve
    recall: ten blocks find 90% of the hardest pairs, those with the maximum allowed edits spread
    evenly. Buckets with more than `bucket_lines` lines are split before pairs are generated.
    """

    min_similarity: float = 0.8
    blocks: int = 10
    bucket_lines: int = 8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def gram_words(self) -> int:
        """The largest n-gram size that leaves enough n-grams unaffected by the allowed edits."""
        edit_ratio = round(1 - self.min_similarity, 6)
        sizes = range(1, _MAX_GRAM_WORDS + 1)
        return max(
            (n for n in sizes if round(n * edit_ratio, 6) <= _MAX_AFFECTED_GRAM_RATIO),
            default=1,
        )

    @property
    def crowd(self) -> int:
        """The bucket size limit: `bucket_lines`, scaled up for shorter, more common n-grams."""
        return self.bucket_lines * 4 ** (_MAX_GRAM_WORDS - self.gram_words)

    def edits(self, words: Column) -> Column:
        """Return the edits allowed for a word count, using integer math to avoid rounding errors."""
        edits_per_million = 10**6 - int(f"{self.min_similarity:f}".replace(".", ""))
        return F.call_function(
            "div", words.cast("long") * edits_per_million, F.lit(10**6)
        ).cast("int")


class Candidates(NamedTuple):
    """Candidate `pairs` (digests `a` and `b`) to verify first, and oversized buckets to search next.

    `crowds` holds the `bucket` and `line` of every entry in an oversized bucket that may have a
    match there. When an oversized bucket's lines share the full SimHash, a pair's `unsplit` is the
    digest of the line that was paired only with the bucket's most frequent line.
    """

    pairs: DataFrame
    crowds: DataFrame


def compute_line_simhashes(
    lines: DataFrame, config: LineLikeness, attempt: int = 0
) -> DataFrame:
    """Return each line's `copies`, `digest`, `size` in words, `parity` and SimHash `blocks`.

    `lines` must have one `text` of single-space-separated words per `digest`. If it was just
    grouped by `digest`, no shuffle is needed. A block with no n-grams is null. Every word flips one
    bit of the parity. Each later `attempt` reseeds the hash and encodes n-gram positions more
    finely, so dissimilar lines eventually get different SimHashes.
    """
    next_words = [
        f"words[(at + {step}) % size(words)]" for step in range(1, config.gram_words)
    ]
    ngram = ["word", *next_words]
    salt = [f"{attempt}, int({attempt} * log2(at + 1))"] if attempt else []
    features = (
        lines.select("digest", "copies", F.split("text", " ").alias("words"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .selectExpr(
            "digest",
            "copies",
            "1L << hash(word) AS flip",
            f"xxhash64({', '.join(ngram + salt)}) AS votes",
            f"double(least({' + '.join(f'octet_length({word})' for word in ngram)}, 64)) AS bytes",
        )
        .withColumn(
            "weight", F.expr("bytes * bytes * bytes * bytes / (1 + (votes >>> 44))")
        )
    )
    # Squaring three times is several times faster than `pow`.
    for _ in range(3):
        features = features.withColumn("weight", F.expr("weight * weight"))
    bit_exprs = (
        f"sum(weight * ((votes >> {bit} & 1) - 0.5D)) > 0" for bit in range(BLOCK_BITS)
    )
    packed_bits = " | ".join(
        f"bigint({bit_expr}) << {bit}" for bit, bit_expr in enumerate(bit_exprs)
    )
    block = F.expr(f"int((votes >> {BLOCK_BITS} & 4095) % {config.blocks}) AS block")
    by_block = features.groupBy("copies", "digest", block).agg(
        F.count("*").alias("size"),
        F.bit_xor("flip").alias("parity"),
        F.expr(packed_bits).alias("bits"),
    )
    blocks = ", ".join(
        f"max(if(block = {n}, bits, NULL))" for n in range(config.blocks)
    )
    return by_block.groupBy("copies", "digest").agg(
        F.sum("size").cast("int").alias("size"),
        F.bit_xor("parity").alias("parity"),
        F.expr(f"array({blocks})").alias("blocks"),
    )


def find_candidates(simhashes: DataFrame, config: LineLikeness) -> Candidates:
    """Self-join lines on their SimHash blocks. The number of pairs is linear in the line count.

    Lines that share a block form a bucket, and small buckets are paired exhaustively. Lines in an
    oversized bucket are paired with its most frequent line, and the bucket is split on increasingly
    many of the following blocks. This links most near-duplicates cheaply; `line_crowds` finds the
    remaining links within oversized buckets.
    """
    eligible = simhashes.filter(config.edits(F.col("size") + 1) > 0)
    entries = eligible.select(
        *_LINE_COLUMNS, F.posexplode("blocks").alias("block", "bits")
    ).dropna()
    entries = entries.select(
        *_LINE_COLUMNS, F.expr(f"bigint(block) << {BLOCK_BITS} | bits AS bucket")
    )
    members = _drop_singleton_buckets(entries).withColumn("whole", F.lit(False))
    is_oversized = F.col("count") > config.crowd
    refined = members.limit(0)
    if not (oversized := members.filter(is_oversized)).isEmpty():
        refined = _drop_singleton_buckets(
            _refine_buckets(oversized, simhashes, config.blocks)
        )
    members = members.unionByName(refined).withColumn("line", F.struct(*_LINE_COLUMNS))

    representatives = (
        members.filter(is_oversized).groupBy("bucket").agg(F.max("line").alias("other"))
    )
    join_targets = representatives.union(
        members.filter(~is_oversized).select("bucket", "line")
    )
    members = members.select(
        "bucket", "line", (F.col("whole") & is_oversized).alias("whole")
    )
    line, other = F.col("line"), F.col("other")
    join_condition = (line < other) & (
        F.col("whole") | may_be_similar(line, other, config)
    )
    joined = lookup_join(members, join_targets, "bucket", also=join_condition)
    digests = line.digest, other.digest
    pairs = joined.groupBy(
        F.least(*digests).alias("a"), F.greatest(*digests).alias("b")
    ).agg(F.max(F.when(F.col("whole"), line.digest)).alias("unsplit"))
    return Candidates(pairs, _prune_unmatchable_lines(oversized, config))


def _prune_unmatchable_lines(oversized: DataFrame, config: LineLikeness) -> DataFrame:
    """Return each `bucket` and `line`, excluding lines known to have no match in their bucket."""
    columns = "bucket", F.struct("digest", "size", "parity").alias("line")
    is_screened = F.col("count") <= _SCREENED_LINES
    screened = oversized.filter(is_screened).select(*columns)
    line, other = F.col("line"), F.col("other")
    may_match = (line.digest != other.digest) & may_be_similar(line, other, config)
    matchable = lookup_join(
        screened, screened.toDF("bucket", "other"), "bucket", "left_semi", may_match
    )
    return matchable.union(oversized.filter(~is_screened).select(*columns))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose `bucket` has more than one entry, and add the bucket's `count`."""
    bucket_counts = materialize_with_shuffle_cleanup(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    entries = bloom_filter_rows(entries, bucket_counts.select("bucket"))
    return materialize_with_shuffle_cleanup(
        lookup_join(entries, bucket_counts.hint("shuffle_hash"), "bucket")
    )


def _refine_buckets(
    oversized: DataFrame, simhashes: DataFrame, num_blocks: int
) -> DataFrame:
    """Re-bucket each entry on 2, 4, ... blocks starting at its own, and on the `whole` SimHash."""
    starts = F.collect_list(F.shiftright("bucket", BLOCK_BITS).cast("int")).alias(
        "starts"
    )
    lines = simhashes.join(oversized.groupBy("digest").agg(starts), "digest")

    def build_bucket(start: Column, width: int) -> Column:
        bits = F.slice(F.concat("blocks", "blocks"), start + 1, width)
        key = F.xxhash64(start, F.lit(width), bits)
        return F.struct(key.alias("bucket"), F.lit(width == num_blocks).alias("whole"))

    def build_buckets(width: int) -> Column:
        return F.transform("starts", lambda start: build_bucket(start, width))

    widths = (2**step for step in range(1, num_blocks.bit_length() - 1))
    all_buckets = F.concat(
        *map(build_buckets, widths), F.array(build_bucket(F.lit(0), num_blocks))
    )
    return materialize_with_shuffle_cleanup(
        lines.select(*_LINE_COLUMNS, F.inline(all_buckets))
    )


def may_be_similar(line: Column, other: Column, config: LineLikeness) -> Column:
    """Prefilter a pair by size and parity, with no false negatives.

    An edit either flips two parity bits, or flips one and changes the size by one.
    """
    max_edits = config.edits(F.greatest(line["size"], other["size"]))
    size_diff = F.abs(line["size"] - other["size"])
    hamming_distance = F.bit_count(line.parity.bitwiseXOR(other.parity))
    return (size_diff <= max_edits) & (size_diff + hamming_distance <= 2 * max_edits)
