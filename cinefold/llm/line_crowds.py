"""Exact similarity search within oversized buckets, where comparing all pairs is too expensive.

Lines already in the same group need no comparison. Lines outside a bucket's largest group
("outsiders") are tested against the whole bucket using a wide parity signature of their words. This
never rejects a similar pair and rejects nearly all others. The few remaining lines are paired only
if their word overlap is large enough.

Buckets with too many outsiders use prefix filtering instead. The bucket's words are sorted by
ascending frequency, and two similar lines must share a word among the first `edits + 1` of each
(Bayardo et al., "Scaling up all pairs similarity search", 2007). Words common to the whole bucket
sort last, so they generate candidates only for lines with few other words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import bind_once
from cinefold.llm.corpus import materialize_with_shuffle_cleanup
from cinefold.llm.line_blocks import LineLikeness, may_be_similar
from cinefold.operators.joins import lookup_join
from cinefold.operators.sieve import bloom_filter_rows
from cinefold.storage.scratch import LoopState

# Up to this many outsiders, comparing parities is cheaper than prefix filtering the bucket.
FEW_OUTSIDERS = 2048

_PARITY_COLUMNS = [f"parity_{number}" for number in range(8)]

# Further repeats of a word share one occurrence number. This can only add candidates, not lose any.
_MAX_NUMBERED_REPEATS = 32


def find_remaining_pairs(
    oversized: DataFrame, texts: DataFrame, groups: DataFrame, config: LineLikeness
) -> DataFrame:
    """Return digest pairs `a` < `b` covering all similar lines that share a bucket but not a group.

    `oversized` holds each `bucket` and `line`, `texts` maps each line's `digest` to its `text`, and
    `groups` maps each already linked `digest` to its `group`. Each candidate pair includes the two
    `groups` it would connect and its `slack`; higher slack means a match is more likely.
    """
    members = materialize_with_shuffle_cleanup(_filter_mixed_buckets(oversized, groups))
    texts = bloom_filter_rows(texts.select("digest", "text"), members.select("digest"))
    members = materialize_with_shuffle_cleanup(_with_wide_parities(members, texts))
    has_few_outsiders = F.col("outsiders") <= FEW_OUTSIDERS
    candidates = _find_outsider_pairs(members.filter(has_few_outsiders), texts, config)
    loop_state = LoopState()
    if not (members_to_index := members.filter(~has_few_outsiders)).isEmpty():
        tokenized = materialize_with_shuffle_cleanup(
            _with_word_hashes(members_to_index, texts), loop_state
        )
        prefix_index = materialize_with_shuffle_cleanup(
            _index_by_rarest_words(tokenized, config), loop_state
        )
        candidates = candidates.union(_find_cross_group_pairs(prefix_index, config))
    digests = "line.digest", "other.digest"
    pairs = candidates.select(
        F.least(*digests).alias("a"),
        F.greatest(*digests).alias("b"),
        F.sort_array(F.array("group", "other_group")).alias("groups"),
        _edit_budget_slack(config).alias("slack"),
    )
    return materialize_with_shuffle_cleanup(pairs.distinct(), loop_state)


def _edit_budget_slack(config: LineLikeness) -> Column:
    """Return the half-edits left after the size and wide parity differences of `line` and `other`."""
    sizes = F.col("line.size"), F.col("other.size")
    hamming_distance = F.expr(
        " + ".join(f"bit_count(line.{name} ^ other.{name})" for name in _PARITY_COLUMNS)
    )
    return (
        2 * config.edits(F.greatest(*sizes))
        - F.abs(sizes[0] - sizes[1])
        - hamming_distance
    )


def _passes_prefilter(config: LineLikeness) -> Column:
    """Check the sizes and parities of `line` and `other`, with no false negatives."""
    return may_be_similar(F.col("line"), F.col("other"), config) & (
        _edit_budget_slack(config) >= 0
    )


def _has_enough_word_overlap(config: LineLikeness) -> Column:
    """Check the word overlap of `line` and `other`, with no false negatives.

    Each word of the longer line that is missing from the other requires an edit.
    """
    max_size = F.greatest("line.size", "other.size")
    overlap = F.col("line.size") - F.size(F.array_except("line.bag", "other.bag"))
    return max_size - overlap <= config.edits(max_size)


def _find_outsider_pairs(
    members: DataFrame, texts: DataFrame, config: LineLikeness
) -> DataFrame:
    """Pair each `line` with each possibly similar outsider (`other`) in its bucket.

    Words cancel out in a parity, so in a bucket of almost similar lines it passes a fixed fraction
    of all pairs. The parity therefore only selects the lines whose words are fetched, and word
    overlap determines the pairs.
    """

    def join_on_bucket(
        left: DataFrame, right: DataFrame, how: str, condition: Column
    ) -> DataFrame:
        right = right.select("bucket", "group", "line").toDF(
            "bucket", "other_group", "other"
        )
        return lookup_join(left, right, "bucket", how, condition)

    is_outsider = F.expr("group != largest")
    may_match = _passes_prefilter(config)
    may_match_other_group = F.expr("group != other_group") & may_match
    outsiders = materialize_with_shuffle_cleanup(
        join_on_bucket(
            members.filter(is_outsider), members, "left_semi", may_match_other_group
        )
    )
    candidates = outsiders.union(
        join_on_bucket(members.filter(~is_outsider), outsiders, "left_semi", may_match)
    )
    candidates = materialize_with_shuffle_cleanup(
        _with_word_bags(
            candidates, bloom_filter_rows(texts, candidates.select("digest"))
        )
    )
    is_canonical_order = F.expr("group = largest OR group < other_group")
    join_condition = is_canonical_order & may_match & _has_enough_word_overlap(config)
    pairs = join_on_bucket(
        candidates, candidates.filter(is_outsider), "inner", join_condition
    )
    line_columns = (
        F.col(name).dropFields("bag").alias(name) for name in ("line", "other")
    )
    return pairs.select("group", "other_group", *line_columns)


def _find_cross_group_pairs(prefix_index: DataFrame, config: LineLikeness) -> DataFrame:
    """Pair each `line` with each possibly similar `other` that shares its `key` but not its group.

    Lines are joined to other groups first and to those groups' lines second, which avoids
    self-joining a large group.
    """
    others = prefix_index.toDF("key", "other_group", "other")
    groups_by_key = others.groupBy("key", "other_group").agg(
        F.when(F.count("*") == 1, F.first("other")).alias("other")
    )
    may_match_other_group = F.expr("group < other_group") & (
        F.isnull("other") | _passes_prefilter(config)
    )
    line_group_pairs = lookup_join(
        prefix_index, groups_by_key, "key", also=may_match_other_group
    ).drop("other")
    pairs = lookup_join(
        line_group_pairs, others, ["key", "other_group"], also=_passes_prefilter(config)
    )
    return pairs.select("group", "other_group", "line", "other")


def _filter_mixed_buckets(oversized: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep buckets with several groups, adding `group`, the `largest` group and the `outsiders` count."""
    members = lookup_join(
        oversized.withColumn("digest", F.col("line.digest")), groups, "digest", "left"
    )
    members = members.withColumn("group", F.coalesce("group", "digest"))
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return lookup_join(members, bucket_stats.filter("outsiders > 0"), "bucket")


def _with_wide_parities(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the `_PARITY_COLUMNS` to each `line`. Every word flips one bit in one of them."""
    words = texts.select("digest", F.explode(F.split("text", " ")).alias("word"))
    words = words.select("digest", F.hash("word").alias("bit"))
    parity_aggs = (
        F.expr(
            f"bit_xor(if((bit >>> 6) % {len(_PARITY_COLUMNS)} = {index}, 1L << bit, 0L)) AS {name}"
        )
        for index, name in enumerate(_PARITY_COLUMNS)
    )
    with_parities = lookup_join(
        members, words.groupBy("digest").agg(*parity_aggs), "digest"
    )
    return with_parities.withColumn("line", F.struct("line.*", *_PARITY_COLUMNS)).drop(
        *_PARITY_COLUMNS
    )


def _with_word_bags(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `bag` of words to each `line`, hashing every word with its occurrence number."""

    def build_bag(words: Column) -> Column:
        def hash_occurrence(word: Column, index: Column) -> Column:
            repeat_cases = (
                F.when(
                    ~F.get(words, index - (num_repeats + 1)).eqNullSafe(word),
                    num_repeats,
                )
                for num_repeats in range(_MAX_NUMBERED_REPEATS)
            )
            return F.hash(word, F.coalesce(*repeat_cases))

        return F.transform(words, hash_occurrence)

    line = F.col("line").withField(
        "bag", bind_once(F.sort_array(F.split("text", " ")), build_bag)
    )
    return lookup_join(members, texts, "digest").select(
        "bucket", "group", "largest", line.alias("line")
    )


def _with_word_hashes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a unique `member` id and the hashed `words` to each bucket member."""
    return lookup_join(members, texts, "digest").select(
        F.monotonically_increasing_id().alias("member"),
        "bucket",
        "group",
        "line",
        F.transform(F.split("text", " "), lambda word: F.hash(word)).alias("words"),
    )


def _index_by_rarest_words(members: DataFrame, config: LineLikeness) -> DataFrame:
    """Index each `line` and its `group` under one `key` for each of its rarest words in the bucket.

    A word that occurs only once in the bucket counts towards the prefix but needs no index entry.
    """
    occurrences = members.select("member", "bucket", F.explode("words").alias("word"))
    occurrences = occurrences.select(
        "member", F.xxhash64("bucket", "word").alias("key")
    )
    repeated_keys = occurrences.groupBy("key").count().filter(F.col("count") > 1)
    with_counts = lookup_join(occurrences, repeated_keys.hint("shuffle_hash"), "key")
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("count", "key")))["key"]
    ranked = members.drop("words").join(
        with_counts.repartition("member")
        .groupBy("member")
        .agg(keys_by_frequency.alias("keys")),
        "member",
    )
    size = F.col("line.size")
    prefix_length = F.greatest(
        config.edits(size) + 1 - (size - F.size("keys")), F.lit(0)
    )
    prefix_keys = F.array_distinct(F.slice("keys", 1, prefix_length))
    return ranked.select(F.explode(prefix_keys).alias("key"), "group", "line")
