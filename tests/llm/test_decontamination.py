"""Test that decontamination detects leaked benchmark items despite edits and keeps clean documents."""

import random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm.alignment import GAP, MATCH, MISMATCH, align, align_all
from cinefold.llm.decontamination import (
    LeakThresholds,
    align_with_items,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from cinefold.llm.queries import contamination_report
from cinefold.llm.seeds import estimate_word_surprisal
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    edited,
    generate_text,
    load_sample_rows,
)

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 60)),
    (2, generate_text(2, 60)),
    (None, generate_text(3, 20)),
]
BENCHMARK_ITEMS += [(4, None), (5, ""), (6, "two words")]
SEQUENCES = st.lists(st.integers(0, 3), max_size=15)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.score == reference_alignment_score(item, passage)
    assert alignment.score == reference_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, SEQUENCES)
def test_batch_alignment_matches_individual_alignments(
    shared_tokens, first_passage, second_passage
):
    items = [
        shared_tokens,
        [7, *shared_tokens],
        [*shared_tokens, 8, 9],
        [7, *shared_tokens, 8, 0],
    ]
    pairs = [
        (np.array(item), np.array(passage))
        for item in items
        for passage in (first_passage, second_passage)
    ]
    assert align_all(pairs) == [align(*pair) for pair in pairs]


def test_detects_verbatim_edited_and_partial_copies(strained):
    item = BENCHMARK_ITEMS[0][1]
    words = BENCHMARK_ITEMS[1][1].split()
    rows = [
        (
            1,
            f"{generate_text(10, 500)} {item.upper().replace(' ', ', ')}. {generate_text(11, 30)}",
        ),
        (2, f"{generate_text(12, 30)} {edited(item, *range(4, 40, 5))}"),
        (3, " ".join(words[:20] + ["an", "aside"] + words[20:40] + words[44:])),
        (
            4,
            f"{generate_text(13, 30)} {' '.join(words[10:25])} {generate_text(14, 30)}",
        ),
        (5, f"{BENCHMARK_ITEMS[3][1]} {generate_text(15, 400)} {item}"),
        (6, f"{generate_text(16, 30)} {' '.join(words[:6])} {generate_text(17, 30)}"),
        (7, " ".join(sorted(words)) + " two words"),
        *((100 + n, f"{generate_text(100 + n, 5)} {item}") for n in range(300)),
    ]
    leaks = find_leaks(documents(strained, rows), benchmark(strained)).collect()
    expected = [(1, 1), (2, 1), (3, 2), (4, 2), (5, None), (5, 1), (7, 6)]
    expected += [(100 + n, 1) for n in range(300)]
    assert sorted(map(str, expected)) == sorted(str(tuple(leak[:2])) for leak in leaks)
    assert [leak[2:] for leak in leaks if leak.doc_id == 1] == [(80, 1.0, 500, 540)]


@pytest.mark.parametrize("questions", [32, 40])
def test_copied_passage_matches_every_question_that_shares_it(spark, questions):
    passage = generate_text(60, 200)
    items = [(n, f"{passage} {generate_text(100 + n, 20)}") for n in range(questions)]
    docs = documents(
        spark, [(1, f"{generate_text(61, 30)} {passage}"), (2, generate_text(62, 300))]
    )
    leaks = find_leaks(docs, benchmark(spark, items)).collect()
    assert sorted(map(tuple, leaks)) == [
        (1, n, 400, 200 / 220, 30, 230) for n in range(questions)
    ]


def test_rare_template_similarity_is_independent_of_item_count(spark):
    template = generate_text(50, 15)
    items = [(n, f"{template} {generate_text(100 + n, 15)}") for n in range(100)]
    docs = documents(
        spark, [(1, f"{template} {generate_text(51, 300)}"), (2, items[7][1])]
    )
    for item_subset in (items[:10], items):
        leaks = find_leaks(docs, benchmark(spark, item_subset)).select(
            "doc_id", "item_id", "similarity"
        )
        expected = [
            (doc_id, n, 1.0 if (doc_id, n) == (2, 7) else 0.5)
            for doc_id in (1, 2)
            for n, _ in item_subset
        ]
        assert sorted(map(tuple, leaks.collect())) == expected


def test_shared_template_scales_linearly_with_exact_match_counts(spark):
    head = generate_text(50, 9)
    tail = generate_text(52, 9)
    items = [
        (n, f"{head} {generate_text(100 + n, 2)} {tail} {generate_text(400 + n, 15)}")
        for n in range(200)
    ]
    docs = documents(spark, items + [(200, f"{head} {tail}")])
    benchmark_df = benchmark(spark, items)
    assert align_with_items(docs, benchmark_df)[0].count() < 3 * 200
    flagged_df = flag_contaminated(docs, benchmark_df).select(
        "doc_id", "n_items", "item_id", "score"
    )
    expected = [(n, 200, n, 70) for n in range(200)] + [(200, 200, 199, 34)]
    assert sorted(map(tuple, flagged_df.collect())) == expected


def test_duplicated_leaks_are_not_treated_as_common_text(spark):
    item = generate_text(70, 30)
    leak = " ".join(item.split()[:15])
    docs = documents(
        spark, [(n, f"{generate_text(100 + n, 5)} {leak}") for n in range(200)]
    )
    assert drop_contaminated(docs, benchmark(spark, [(1, item)])).isEmpty()
    single_surprisal, duplicated_surprisal = (
        estimate_word_surprisal(documents(spark, [(1, item)] * num_copies))
        for num_copies in (1, 500)
    )
    assert (single_surprisal == duplicated_surprisal).all()


def test_recall_against_all_pairs_alignment(spark):
    rng = random.Random(7)
    common_words = generate_text(7, 12).split()
    chinese_chars = [chr(0x4E00 + n) for n in range(900)]
    items = [generate_text(n, rng.randint(15, 60)).split() for n in range(16)]
    items += [rng.choices(chinese_chars, k=rng.randint(8, 40)) for _ in range(4)]
    items += [
        rng.choices(common_words, k=20) + generate_text(n, 25).split()
        for n in range(30, 34)
    ]

    def make_variants(words: list[str]) -> list[list[str]]:
        filler = "乤" if words[0] in chinese_chars else "other"
        with_substitutions = [
            [filler if n % k == 1 else w for n, w in enumerate(words)]
            for k in (2, 3, 5)
        ]
        with_insertions = [
            w for n, word in enumerate(words) for w in [word] + [filler] * (n % 2)
        ]
        return [
            *with_substitutions,
            with_insertions,
            [word for word in words if rng.random() < 0.7],
            words[:13],
        ]

    texts = [variant for item in items for variant in make_variants(item)] + [
        items[-1][:14]
    ] * 100
    texts = [
        rng.choices(common_words, k=15) + t + generate_text(n + 99, 9).split()
        for n, t in enumerate(texts)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := align(np.array(item), np.array(text)).score)
        >= LeakThresholds().needed(len(item))
    }

    def to_rows(token_lists: list[list[str]]):
        return enumerate(
            "".join(w if w in chinese_chars else f" {w} " for w in tokens)
            for tokens in token_lists
        )

    leaks = find_leaks(
        documents(spark, to_rows(texts)), benchmark(spark, to_rows(items))
    ).collect()
    actual = {leak[:3] for leak in leaks}
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_handles_edge_case_rows(spark):
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[0][1]),
        (1005, BENCHMARK_ITEMS[0][1]),
        (8, BENCHMARK_ITEMS[1][1]),
        (8, BENCHMARK_ITEMS[1][1]),
    ]
    docs = documents(spark, make_edge_case_rows() + contaminated_rows)
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark)),
        documents(spark, make_edge_case_rows()),
    )
    assert_same_rows(
        flag_contaminated(docs, benchmark(spark)).select("doc_id", "contaminated"),
        [
            {"doc_id": row[0], "contaminated": row in contaminated_rows}
            for row in make_edge_case_rows() + contaminated_rows
        ],
    )


def test_handles_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_sample_report_is_bounded_by_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text: str, size: int) -> set:
        words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        return {
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        }

    def find_overlapping_doc_ids(size: int) -> set[int]:
        items = load_sample_rows(sample_dir, "benchmark", "item_id")
        benchmark_ngrams = set().union(
            *(extract_ngrams(text, size) for _, text in items)
        )
        return {
            doc_id
            for doc_id, text in load_sample_rows(sample_dir)
            if extract_ngrams(text, size) & benchmark_ngrams
        }

    report = contamination_report(spark, sample_dir).collect()
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in report if row.contaminated}
        <= find_overlapping_doc_ids(5)
    )
