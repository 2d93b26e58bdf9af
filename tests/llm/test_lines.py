"""Test line deduplication against an all-pairs reference. Inline test data is synthetic."""

import random
import time
from collections import Counter, defaultdict
from functools import cache
from itertools import islice, product

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from cinefold.llm import line_blocks, line_crowds
from cinefold.llm import lines as line_dedup
from cinefold.llm.corpus import read_documents
from cinefold.llm.hamming import signed
from cinefold.llm.line_blocks import (
    LineLikeness,
    find_candidates,
    compute_line_simhashes,
)
from cinefold.llm.line_edits import encode_words_as_chars, is_within_edit_distance
from cinefold.llm.lines import (
    dedupe_lines,
    distinct_lines,
    drop_duplicate_lines,
    find_similar_line_pairs,
    extract_normalised_lines,
)
from cinefold.llm.queries import deduplicated_lines
from cinefold.operators.graph import connected_components
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    find_connected_components,
    documents,
    edited,
    id_sort_key,
    generate_text,
    load_sample_rows,
)


def digest(text: str) -> int:
    return signed(xxhash.xxh64_intdigest(text.encode(), 42))


def normalised(line: str) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}]+", line.lower()))


@cache
def word_bag(words: tuple[str, ...]) -> frozenset:
    return frozenset(
        (word, n) for word, count in Counter(words).items() for n in range(count)
    )


def edit_distance(first: tuple, second: tuple) -> int:
    """Compute the word-level Levenshtein distance with Myers' bit-parallel algorithm."""
    match_masks = defaultdict(int)
    full_mask = (1 << len(first)) - 1
    for position, word in enumerate(first):
        match_masks[word] |= 1 << position
    v_pos, v_neg = full_mask, 0
    for word in second:
        diag_zero = (
            ((match_masks[word] & v_pos) + v_pos) ^ v_pos | match_masks[word] | v_neg
        )
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def find_similar_pairs(lines: set[tuple]) -> list[tuple[tuple, tuple]]:
    """Return all pairs of lines that are at least 80% similar.

    Uses prefix filtering: similar lines must share a word from the rarest fifth of their words.
    """
    word_counts = Counter(w for line in lines for w in line)
    inverted_index = defaultdict(list)
    pairs = []
    for line in lines:
        rarest = set(
            sorted(line, key=lambda word: (word_counts[word], word))[
                : len(line) // 5 + 1
            ]
        )
        for other in {other for word in rarest for other in inverted_index[word]}:
            max_edits = max(len(line), len(other)) // 5
            if (
                abs(len(line) - len(other)) <= max_edits
                and edit_distance(line, other) <= max_edits
            ):
                pairs.append((line, other))
        for word in rarest:
            inverted_index[word].append(line)
    return pairs


def compute_simhashes(spark, lines: list[str]):
    distinct_df = distinct_lines(
        extract_normalised_lines(documents(spark, enumerate(lines)))
    )
    return compute_line_simhashes(distinct_df, LineLikeness())


def reference_line_dedup(rows, config: LineLikeness = LineLikeness()) -> list[dict]:
    def is_similar(first: tuple, second: tuple) -> bool:
        max_edits = max(len(first), len(second)) * (1 - config.min_similarity) + 1e-9
        # Lower bound: each word of the longer line that is missing from the other costs one edit.
        is_candidate = (
            max(len(first), len(second)) - len(word_bag(first) & word_bag(second))
            <= max_edits
        )
        return is_candidate and edit_distance(first, second) <= max_edits

    def sort_key(row) -> tuple:
        return id_sort_key(row[0]), digest(row[1] or "")

    lines_by_row = {
        row: [] if row[1] is None else row[1].split("\n")
        for row in sorted(rows, key=sort_key)
    }
    distinct = {
        normalised(line) for doc_lines in lines_by_row.values() for line in doc_lines
    }
    groups = find_connected_components(distinct - {()}, is_similar)
    seen, results = set(), {}
    for (doc_id, text), doc_lines in lines_by_row.items():
        kept_lines = []
        for line in doc_lines:
            group = groups.get(normalised(line), object())
            kept_lines += [line] * (group not in seen)
            seen.add(group)
        counts = {
            "doc_id": doc_id,
            "n_lines": len(doc_lines),
            "n_removed": len(doc_lines) - len(kept_lines),
        }
        results[doc_id, text] = counts | {"text": text and "\n".join(kept_lines)}
    return [results[row] for row in rows]


def test_weighted_simhash_matches_reference(spark):
    def reference_blocks(words: list[str]) -> list[int | None]:
        bit_sums = defaultdict(lambda: [0.0] * 32)
        for start in range(len(words)):
            ngram = [words[(start + n) % len(words)].encode() for n in range(3)]
            ngram_hash = 42
            for word in ngram:
                ngram_hash = xxhash.xxh64_intdigest(word, ngram_hash)
            weight = (
                min(sum(map(len, ngram)), 64) ** 4 / (1 + (ngram_hash >> 44))
            ) ** 8
            for bit in range(32):
                bit_sums[(ngram_hash >> 32 & 4095) % 10][bit] += (
                    weight if ngram_hash >> bit & 1 else -weight
                )
        blocks = {
            n: sum((s > 0) << bit for bit, s in enumerate(sums))
            for n, sums in bit_sums.items()
        }
        return [blocks.get(index) for index in range(10)]

    lines = [
        generate_text(n, n, "ru" if n % 2 else "en") for n in [*range(1, 48), 5000]
    ]
    actual = {
        row.digest: (row.size, row.blocks)
        for row in compute_simhashes(spark, lines).collect()
    }
    assert actual == {
        digest(s): (len(s.split()), reference_blocks(s.split())) for s in lines
    }


def test_removes_lines_at_edit_threshold_and_keeps_lines_above_it(spark):
    rows, expected = [], set()
    for seed, n in enumerate([*range(5, 90)] * 10):
        near = generate_text(seed, n)
        far = generate_text(seed + 1000, n)
        kept_text = f"{far}\n{edited(far, 0, *range(2, n - 2, 5))}\n{near}"
        rows.append((seed, f"{kept_text}\n{edited(near, *range(2, n - 2, 5))}"))
        expected.add((seed, kept_text))
    actual = {row[:2] for row in drop_duplicate_lines(documents(spark, rows)).collect()}
    assert len(actual) == len(rows) and actual <= expected | set(rows)
    assert len(actual & expected) >= 0.9 * len(rows)


def test_candidate_count_scales_linearly_with_template_lines(spark):
    def count_candidates(size: int) -> int:
        lines = [
            f"{generate_text(n % 5, 14)} {generate_text(n + 10, 6)}"
            for n in range(size)
        ]
        return find_candidates(
            compute_simhashes(spark, lines), LineLikeness()
        ).pairs.count()

    base_count = count_candidates(2000)
    doubled_count = count_candidates(4000)
    assert 0 < doubled_count <= 2.5 * base_count and doubled_count < 10 * 4000


def test_finds_near_duplicates_among_many_template_lines(spark):
    unique_words = map("".join, product("abcdefghij", repeat=4))
    lines = [
        " ".join([generate_text(1, 14), *islice(unique_words, 6)]) for _ in range(1000)
    ]
    lines += [edited(line, n % 14, 19 - n % 3) for n, line in enumerate(lines[:200])]
    docs = documents(spark, enumerate(lines))
    kept_ids = {row.doc_id for row in drop_duplicate_lines(docs).collect()}
    assert kept_ids >= set(range(1000)) and len(kept_ids) <= 1000 + 0.05 * 200


@pytest.mark.parametrize("screened", [0, 10_000])
def test_similar_lines_sharing_a_block_are_connected_regardless_of_bucket_size(
    spark, monkeypatch, screened
):
    monkeypatch.setattr(line_blocks, "_SCREENED_LINES", screened)
    monkeypatch.setattr(line_crowds, "FEW_OUTSIDERS", screened)
    rng = random.Random(7)
    vocabulary = generate_text(7, 40).split()
    lines = {
        " ".join(
            [
                generate_text(1, 5),
                *(word[:3] for word in rng.choices(vocabulary, k=n % 3 + 3)),
            ]
        )
        for n in range(900)
    }
    simhashes = compute_simhashes(spark, sorted(lines)).collect()
    blocks = {
        row.digest: {b for b in enumerate(row.blocks) if b[1] is not None}
        for row in simhashes
    }
    pairs = find_similar_pairs(set(map(normalised, lines)))
    pairs = {tuple(sorted(digest(" ".join(line)) for line in pair)) for pair in pairs}
    colliding_pairs = [(a, b) for a, b in pairs if blocks[a] & blocks[b]]
    links = find_similar_line_pairs(
        extract_normalised_lines(documents(spark, enumerate(lines))), LineLikeness()
    )
    groups = dict(connected_components(links).collect())
    assert len(colliding_pairs) > 100 and set(map(tuple, links.collect())) <= pairs
    assert sum(groups.get(a, a) != groups.get(b, b) for a, b in colliding_pairs) == 0


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of line pairs passed to each edit-distance check."""
    counts, original = [], line_dedup._alike

    def spy(pairs, *args):
        counts.append(pairs.count())
        return original(pairs, *args)

    monkeypatch.setattr(line_dedup, "_alike", spy)
    return counts


def test_lines_sharing_a_passage_avoid_all_pairs_comparison(spark, compared):
    rows = [
        (n, f"{generate_text(n + 10, n % 24 + 1)} {generate_text(1, 50)}")
        for n in range(960)
    ]
    kept_ids = {
        row.doc_id for row in drop_duplicate_lines(documents(spark, rows)).collect()
    }
    assert {n for n in kept_ids if n % 24 < 12} == {0}
    assert kept_ids >= {n for n, _ in rows if n % 24 > 16}
    assert sum(compared) < 10 * len(rows)


@pytest.mark.parametrize("decoy", [False, True])
def test_linking_two_groups_takes_one_comparison_unless_best_candidate_fails(
    spark, compared, decoy
):
    base = f"{generate_text(1, 30)} {'again ' * 40}end"
    config = LineLikeness()
    groups = {f"{generate_text(n + 10, 3)} {base}": n % 2 for n in range(40)}
    if decoy:
        groups[" ".join(reversed(next(iter(groups)).split()))] = 1
    texts = distinct_lines(
        extract_normalised_lines(documents(spark, enumerate(groups)))
    )
    line = F.struct("digest", "size", "parity").alias("line")
    bucket_df = compute_simhashes(spark, list(groups)).select(
        F.lit(0).alias("bucket"), line
    )
    bucket_df = spark.createDataFrame(bucket_df.toArrow())
    known_groups = [(digest(text), group) for text, group in groups.items()]
    known_groups = spark.createDataFrame(known_groups, "digest long, group long")
    pairs = line_crowds.find_remaining_pairs(bucket_df, texts, known_groups, config)
    links = line_dedup._find_cross_group_links(pairs, texts, config)
    assert (links.count(), compared) == ((400, [1, 420]) if decoy else (1, [1, 0]))


def test_bucket_of_identical_simhashes_is_rehashed_until_it_splits(spark):
    sizes = [size for step in range(9) for size in (10 * 2**step, 10 * 2**step + 1)]
    rows = [(size, "again " * size) for size in sizes]
    assert (
        compute_simhashes(spark, [text for _, text in rows])
        .select("blocks")
        .distinct()
        .count()
        == 1
    )
    assert_same_rows(dedupe_lines(documents(spark, rows)), reference_line_dedup(rows))


def test_very_long_lines_are_compared_within_time_limit(spark):
    words = list(map("".join, product("abcdefghij", repeat=5)))
    variant = [
        "first",
        *words[1:30_000],
        *["inserted"] * 5000,
        *words[30_000:-1],
        "last",
    ]
    rows = [(1, " ".join(words)), (2, " ".join(variant)), (3, " ".join(words[::-1]))]
    encoded_df = documents(spark, rows).select(
        encode_words_as_chars(F.split("text", " ")).alias("b"), "doc_id"
    )
    a = F.lit(encoded_df.filter("doc_id = 1").first().b)
    start_time = time.monotonic()
    results = encoded_df.select(
        "doc_id", is_within_edit_distance(a, F.col("b"), F.lit(20_000))
    ).collect()
    assert (
        dict(results) == {1: True, 2: True, 3: False}
        and time.monotonic() - start_time < 20
    )
    assert {
        row.doc_id for row in drop_duplicate_lines(documents(spark, rows)).collect()
    } == {1, 3}


def test_edit_distance_bounds_for_long_lines_do_not_change_results(spark):
    rng, rows = random.Random(5), []
    for vocab_size, edits in product((2, 30, 5000), (0, 3, 200, 900)):
        first = [str(rng.randrange(vocab_size)) for _ in range(2200)]
        second = list(first)
        for pos in rng.choices(range(2200), k=edits):
            second[pos : pos + rng.choice([0, 1, 1, 9])] = rng.sample(
                first, rng.choice([0, 1, 1, 9])
            )
        rows.append((first, second, edit_distance(first, second)))
    pairs = spark.createDataFrame(rows, "a array<string>, b array<string>, edits int")
    pairs = pairs.select(
        encode_words_as_chars(F.col("a")), encode_words_as_chars(F.col("b")), "edits"
    ).collect()
    a, b, edits = map(F.col, ("a", "b", "edits"))
    result_df = spark.createDataFrame(pairs, "a binary, b binary, edits int").select(
        is_within_edit_distance(a, b, edits),
        (edits > 0) & is_within_edit_distance(a, b, edits - 1),
    )
    assert set(map(tuple, result_df.collect())) == {(True, False)}


def test_recall_and_precision_on_large_sample(spark, large_sample_dir):
    texts = {text for _, text in load_sample_rows(large_sample_dir) if text}
    pairs = find_similar_pairs(
        {normalised(line) for text in texts for line in text.split("\n")}
    )
    pairs = {tuple(sorted(digest(" ".join(line)) for line in pair)) for pair in pairs}
    links = find_similar_line_pairs(
        extract_normalised_lines(read_documents(spark, large_sample_dir)),
        LineLikeness(),
    )
    groups = dict(connected_components(links).collect())
    assert set(map(tuple, links.collect())) <= pairs
    assert (
        sum(groups.get(a, a) == groups.get(b, b) for a, b in pairs)
        >= 0.98 * len(pairs)
        > 0
    )


def test_report_on_sample_removes_almost_all_near_duplicates(spark, sample_dir):
    def extract_lines(texts) -> list[tuple]:
        return [
            words
            for text in texts
            for words in map(normalised, text.split("\n"))
            if words
        ]

    before = set(extract_lines(text or "" for _, text in load_sample_rows(sample_dir)))
    after = extract_lines(
        row.text or "" for row in deduplicated_lines(spark, sample_dir).collect()
    )
    pairs = find_similar_pairs(before)
    assert len(after) == len(set(after)) and len(
        find_similar_pairs(set(after))
    ) <= 0.02 * len(pairs)
    assert before - set(after) <= {line for pair in pairs for line in pair}


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_substitutions_insertions_and_deletions_with_small_vocabulary(
    spark, similarity
):
    rng = random.Random(3)
    vocabulary = generate_text(3, 25).split()
    rows = []
    for _ in range(90):
        words = rng.choices(vocabulary, k=rng.randint(1, 24))
        for _ in range(3):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randint(1, 1 + int(len(words) * (1 - similarity)))):
                pos, (n_deleted, n_inserted) = rng.randint(0, len(words)), rng.choice(
                    [(1, 1), (0, 1), (1, 0)]
                )
                words[pos : pos + n_deleted] = rng.choices(vocabulary, k=n_inserted)
    config = LineLikeness(min_similarity=similarity)
    actual = dedupe_lines(documents(spark, rows), config).collect()
    removed_ids, duplicate_ids = (
        {row["doc_id"] for row in result if row["n_removed"]}
        for result in (actual, reference_line_dedup(rows, config))
    )
    assert removed_ids <= duplicate_ids and len(removed_ids) >= 0.95 * len(
        duplicate_ids
    )


def test_worked_example(spark):
    rows = [
        (2, "© 2023 All rights reserved.\n\nOwn words\n---\nown  WORDS!"),
        (1, "Hello there\n---\n2024, all rights reserved"),
        (3, "Hello, there.\n"),
        (4, "there hello"),
        (5, None),
    ]
    expected = [(2, "\nOwn words\n---"), rows[1], rows[3], rows[4]]
    assert_same_rows(
        drop_duplicate_lines(documents(spark, rows)), documents(spark, expected)
    )


@pytest.mark.parametrize(
    "likeness", [LineLikeness(), LineLikeness(min_similarity=0.95)]
)
def test_near_duplicates_and_edge_case_rows_match_reference(strained, likeness):
    rng = random.Random(2)

    def make_variant() -> str:
        return edited(
            generate_text(rng.randrange(3), 50),
            *rng.sample(range(50), rng.randint(0, 3)),
        )

    rows = [
        (n, "\n".join([make_variant(), generate_text(n + 10, 9), make_variant()]))
        for n in range(100)
    ]
    rows += make_edge_case_rows()
    expected = reference_line_dedup(rows, likeness)
    assert_same_rows(dedupe_lines(documents(strained, rows), likeness), expected)
    exact_only = reference_line_dedup(rows, LineLikeness(min_similarity=1.0))
    assert sum(row["n_removed"] for row in expected) > 10 + sum(
        r["n_removed"] for r in exact_only
    )


def test_empty_input(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
