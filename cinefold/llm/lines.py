"""Fuzzy line deduplication using only DataFrame functions.

Each line is normalised to its lower-case words, so case, spacing, punctuation and numbers are
ignored. Exact duplicates are collapsed first. The distinct lines are then self-joined on their
SimHash blocks, and candidate pairs are linked if their word edit distance is small enough. The
first occurrence in each connected component is kept.

Every link is verified, so no line is removed because of an unchecked candidate, and exact
duplicates are always found. Near-duplicates can be missed only if they share no block; see
`LineLikeness` for the expected recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.arrays import bind_once, coalesce_to_empty_array
from cinefold.llm.corpus import (
    DOCUMENT_KEY,
    document_id,
    prefer_hash_joins,
    select_keyed_rows,
    select_keyed_texts,
    materialize_with_shuffle_cleanup,
)
from cinefold.llm.line_blocks import (
    Candidates,
    LineLikeness,
    find_candidates,
    compute_line_simhashes,
)
from cinefold.llm.line_crowds import find_remaining_pairs
from cinefold.llm.line_edits import (
    encode_words_as_chars,
    is_within_edit_distance,
    word_count,
)
from cinefold.operators.graph import connected_components
from cinefold.operators.joins import lookup_join, union_all
from cinefold.operators.sieve import matching, bloom_filter_rows
from cinefold.storage.scratch import LoopState

# Listing a-z first avoids a Unicode table lookup for most characters. Nothing after a word can
# fail, so it never backtracks, and Java scans a greedy class faster than a possessive one.
_WORD_PATTERN = r"[a-z[\p{L}\p{M}]]+"
_PHRASE_PATTERN = f"{_WORD_PATTERN}(?: {_WORD_PATTERN})*+"
_OCCURRENCE_KEY = [*DOCUMENT_KEY, "number"]


def dedupe_lines(docs: DataFrame, likeness: LineLikeness = LineLikeness()) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `n_removed` and `text` with duplicate lines removed.

    Lines are split on line feeds. The occurrence with the smallest id, then text hash, then line
    number is kept. Lines without letters are always kept. A null text stays null and has no lines.
    Lines of any length are compared in full; for very long lines this takes quadratic time only if
    they are neither clearly similar nor clearly different. See the package documentation for other
    edge cases.
    """
    annotated = _with_removed_lines(
        docs.select(document_id(), F.col("text").cast("string")), likeness
    )
    newline_count = F.octet_length("row.text") - F.octet_length(
        F.replace("row.text", F.lit("\n"))
    )
    return annotated.select(
        "row.doc_id",
        F.coalesce(newline_count + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.size("removed").cast("long").alias("n_removed"),
        F.col("kept").alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame,
    likeness: LineLikeness = LineLikeness(),
    min_kept_share: float = 0.0,
) -> DataFrame:
    """Return `docs` with each `text` deduplicated as in `dedupe_lines`.

    A row is dropped if deduplication removes all of its words or leaves less than `min_kept_share`
    of its bytes.
    """
    annotated = _with_removed_lines(docs, likeness)
    has_enough_text = F.octet_length("kept") >= min_kept_share * F.octet_length(
        "row.text"
    )
    retained = annotated.filter(
        (F.size("removed") == 0)
        | (F.col("kept").rlike(_WORD_PATTERN) & has_enough_text)
    )
    return retained.select(
        F.col("row").withField("text", F.col("kept")).alias("row")
    ).select("row.*")


def extract_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return the document key, `number`, normalised `text`, `digest` and `copies` of lines with words."""
    phrases = F.regexp_extract_all(F.lower("line"), F.lit(_PHRASE_PATTERN), 0)
    return (
        select_keyed_texts(docs)
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        # The generator blocks predicate pushdown, so the filter does not extract the words again.
        .select(
            *_OCCURRENCE_KEY,
            F.explode(F.array(F.concat_ws(" ", phrases))).alias("text"),
        )
        .filter(F.col("text") != "")
        .withColumns({"digest": F.xxhash64("text"), "copies": F.lit(1)})
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate normalised lines by `digest`, keeping the `text` and summing `copies`."""
    copies = F.sum("copies").alias("copies")
    return lines.groupBy("digest").agg(F.first("text").alias("text"), copies)


def find_similar_line_pairs(lines: DataFrame, likeness: LineLikeness) -> DataFrame:
    """Return the digests `a` and `b` of distinct normalised lines verified to be similar.

    Similar lines that share a block always end up connected, regardless of bucket size. A cheap
    candidate pass links most of them, and an exact search then finds links between the resulting
    groups.
    """
    pairs, oversized = _search_candidates(distinct_lines(lines), likeness)
    oversized = materialize_with_shuffle_cleanup(oversized)
    candidate_digests = materialize_with_shuffle_cleanup(
        _ends(pairs).union(oversized.select("line.digest")).distinct()
    )
    candidate_lines = materialize_with_shuffle_cleanup(
        distinct_lines(matching(lines, candidate_digests))
    )
    links = _find_initial_links(pairs, candidate_lines, likeness)
    if oversized.isEmpty():
        return links
    groups = connected_components(links).toDF("digest", "group")
    remaining_pairs = find_remaining_pairs(oversized, candidate_lines, groups, likeness)
    return links.union(
        _find_cross_group_links(remaining_pairs, candidate_lines, likeness)
    )


def _find_initial_links(
    pairs: DataFrame, candidate_lines: DataFrame, likeness: LineLikeness
) -> DataFrame:
    """Return the verified links among `pairs` and among the lines they mark as `unsplit`.

    In an oversized bucket of identical SimHashes, lines similar to the most frequent line join its
    group. The others are rehashed together in the next attempt.
    """
    links = []
    while True:
        links.append(
            materialize_with_shuffle_cleanup(
                _alike(pairs.select("a", "b"), candidate_lines, likeness)
            )
        )
        unsplit = (
            pairs.dropna().join(links[-1], ["a", "b"], "left_anti").select("unsplit")
        )
        if unsplit.isEmpty():
            return union_all(links)
        lines = materialize_with_shuffle_cleanup(
            candidate_lines.join(unsplit.toDF("digest"), "digest")
        )
        pairs = _search_candidates(
            distinct_lines(lines), likeness, attempt=len(links)
        ).pairs


def _find_cross_group_links(
    pairs: DataFrame, lines: DataFrame, likeness: LineLikeness
) -> DataFrame:
    """Verify the output of `find_remaining_pairs`, linking every two `groups` with a similar pair.

    One link is enough to connect two groups, so their other pairs are compared only if the pair
    with the highest slack fails.
    """
    best_pairs = pairs.groupBy("groups").agg(
        F.max(F.struct("slack", "a", "b")).alias("pair"), F.count("*").alias("count")
    )
    first_pass = materialize_with_shuffle_cleanup(
        best_pairs.filter("count > 1").select("pair.a", "pair.b", "groups")
    )
    if not first_pass.isEmpty():
        first_pass = materialize_with_shuffle_cleanup(
            _alike(first_pass, lines, likeness)
        )
        pairs = lookup_join(pairs, first_pass.select("groups"), "groups", "left_anti")
    return first_pass.select("a", "b").union(
        materialize_with_shuffle_cleanup(
            _alike(pairs.select("a", "b"), lines, likeness)
        )
    )


def _search_candidates(
    lines: DataFrame, likeness: LineLikeness, attempt: int = 0
) -> Candidates:
    """Find candidates among distinct lines, then delete the intermediate SimHashes from disk."""
    loop_state = LoopState()
    simhashes = materialize_with_shuffle_cleanup(
        compute_line_simhashes(lines, likeness, attempt), loop_state
    )
    pairs, oversized = find_candidates(simhashes, likeness)
    return Candidates(materialize_with_shuffle_cleanup(pairs, loop_state), oversized)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("digest"))


def _alike(pairs: DataFrame, lines: DataFrame, likeness: LineLikeness) -> DataFrame:
    lines = bloom_filter_rows(lines, _ends(pairs))
    columns = pairs.columns
    encoded_lines = lines.select(
        "digest", encode_words_as_chars(F.split("text", " ")).alias("words")
    )
    for side in ("a", "b"):
        pairs = lookup_join(pairs, encoded_lines.toDF(side, f"{side}_words"), side)
    a, b = F.col("a_words"), F.col("b_words")
    max_edits = likeness.edits(F.greatest(word_count(a), word_count(b)))
    return pairs.filter(is_within_edit_distance(a, b, max_edits)).select(columns)


def _with_removed_lines(docs: DataFrame, likeness: LineLikeness) -> DataFrame:
    """Return each `row` with its `removed` line numbers and its deduplicated text as `kept`."""
    # The lines are as large as the texts, so delete them from disk once the removals are known.
    loop_state = LoopState()
    with prefer_hash_joins(docs.sparkSession):
        duplicates = _find_duplicate_occurrences(
            materialize_with_shuffle_cleanup(
                extract_normalised_lines(docs), loop_state
            ),
            likeness,
        )
        removed = F.collect_set("number").alias("removed")
        removals = materialize_with_shuffle_cleanup(
            duplicates.groupBy(*DOCUMENT_KEY).agg(removed), loop_state
        )

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    deduplicated_text = bind_once(F.split("row.text", "\n"), join_kept_lines)
    kept_text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    annotated = lookup_join(select_keyed_rows(docs), removals, DOCUMENT_KEY, "left")
    annotated = annotated.withColumn("kept", F.explode(F.array(kept_text)))
    return annotated.select(
        "row", coalesce_to_empty_array("removed").alias("removed"), "kept"
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, likeness: LineLikeness
) -> DataFrame:
    """Return the document key and line `number` of every occurrence except the first in its group."""
    components = connected_components(
        find_similar_line_pairs(occurrences, likeness)
    ).toDF("digest", "group")
    exact_duplicates = occurrences.groupBy("digest").count().filter(F.col("count") > 1)
    groups = exact_duplicates.join(components, "digest", "full")
    groups = groups.select("digest", F.coalesce("group", "digest").alias("group"))
    members = materialize_with_shuffle_cleanup(
        lookup_join(occurrences, groups, "digest").select(*_OCCURRENCE_KEY, "group")
    )
    occurrence_key = F.struct(*_OCCURRENCE_KEY)
    first_occurrences = members.groupBy("group").agg(
        F.min(occurrence_key).alias("first")
    )
    return lookup_join(members, first_occurrences, "group").filter(
        occurrence_key != F.col("first")
    )
