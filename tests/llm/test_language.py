"""Test that forward-backward is exact and the trained CRF detects languages and code-switching."""

from dataclasses import replace
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
import regex

from cinefold.llm.corpus import read_documents
from cinefold.llm.crf import forward_backward
from cinefold.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_tagger,
)
from cinefold.llm.queries import predicted_languages
from tests.llm.corpora import SYLLABLES, make_edge_case_rows, documents, generate_text

ROWS_WITHOUT_LETTERS = [(1, None), (2, ""), (3, "12 + 🎬 ́")]


@pytest.fixture(scope="module")
def tagger(spark):
    languages = [*SYLLABLES] * 20
    rows = [(n, generate_text(n, 80, language)) for n, language in enumerate(languages)]
    edge_case_rows = [(None, "unlabelled"), *ROWS_WITHOUT_LETTERS]
    return train_language_tagger(
        documents(
            spark, rows + edge_case_rows, lang=[*languages, None, "xx", "xx", "xx"]
        )
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = np.array([2, 0, 5, 1, 5])
    tokens = rng.integers(5, size=lengths.sum())
    marginals = []
    transition_counts = np.zeros((3, 3))
    for sequence in np.split(tokens, np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(sequence)))
        weights = np.exp(
            [
                scores[sequence, p].sum()
                + sum(transitions[label_pair] for label_pair in pairwise(p))
                for p in paths
            ]
        )
        marginals.append(np.zeros((len(sequence), 3)))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[-1][range(len(sequence)), path] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability
    actual = forward_backward(scores, tokens, lengths, transitions)
    assert np.allclose(actual[0], np.concatenate(marginals), atol=1e-5)
    assert np.allclose(actual[1], transition_counts, atol=1e-5)


def test_learned_transitions_favor_same_language(tagger):
    assert tagger.languages == ("de", "en", "ru")
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_language_spans_use_code_point_offsets(spark, tagger):
    word_counts = {"de": 9, "ru": 30, "en": 11}
    segments = [
        (language, generate_text(500 + num_words, num_words, language))
        for language, num_words in word_counts.items()
    ]
    text = "🎬 " + " — ".join(segment for _, segment in segments) + "."
    [row] = identify_languages(documents(spark, [(1, text)]), tagger).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert (row.lang_pred, row.score) == ("ru", pytest.approx(0.6, abs=0.02))


def test_prediction_uses_full_text(spark, tagger):
    text = f"{generate_text(600, 8000, 'de')} {generate_text(601, 12_000, 'en')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), tagger).first().lang_pred
        == "en"
    )


def test_training_uses_full_text(spark):
    numeric_text = "12 345 " * 300
    rows = [
        (
            n,
            f"{generate_text(n, 40, 'de')} {numeric_text} {generate_text(n + 50, 40, 'de')}",
        )
        for n in range(30)
    ]
    rows += [(n, generate_text(n, 80)) for n in range(30, 60)]
    docs = documents(spark, rows, lang=["de"] * 30 + ["en"] * 30)
    predictions = identify_languages(docs, train_language_tagger(docs)).collect()
    assert [row.lang_pred for row in sorted(predictions)] == ["de"] * 30 + ["en"] * 30
    with pytest.raises(ValueError, match="more than 1 "):
        train_language_tagger(docs, max_languages=1)


def test_predictions_match_brute_force_enumeration(spark, tagger):
    def predict_brute_force(text: str) -> tuple[str, float]:
        words = regex.findall(r"\p{L}+", text)
        word_log_probs = np.log(
            tagger.chances(pa.array(words), np.ones(len(words), int)).astype(float)
        )
        paths = np.array(list(product(range(3), repeat=len(words))))
        transition_scores = tagger.transitions[paths[:, :-1], paths[:, 1:]]
        weights = np.exp(
            word_log_probs[range(len(words)), paths].sum(1) + transition_scores.sum(1)
        )
        language_shares = [
            weights @ (paths == n).mean(1) / weights.sum() for n in range(3)
        ]
        return tagger.languages[np.argmax(language_shares)], pytest.approx(
            max(language_shares), abs=1e-4
        )

    cases = enumerate(product(SYLLABLES, SYLLABLES, (1, 4)))
    rows = [
        (
            n,
            f"{generate_text(n, num_words, lang_a)}, 7 {generate_text(n + 90, 2, lang_b)}",
        )
        for n, (lang_a, lang_b, num_words) in cases
    ]
    predictions = sorted(identify_languages(documents(spark, rows), tagger).collect())
    assert [row[1:3] for row in predictions] == [
        predict_brute_force(text) for _, text in rows
    ]


def test_tie_resolves_to_first_language(spark, tagger):
    uniform_tagger = replace(
        tagger, weights=0 * tagger.weights, transitions=0 * tagger.transitions
    )
    row = identify_languages(
        documents(spark, [(1, generate_text(1, 9, "ru"))]), uniform_tagger
    ).first()
    assert row[1:3] == ("de", round(1 / 3, 4))


def test_handles_edge_case_rows(spark, tagger):
    mixed_text = " ".join(generate_text(700, 20, language) for language in SYLLABLES)
    docs = documents(
        spark, [*make_edge_case_rows(), *ROWS_WITHOUT_LETTERS, (4, mixed_text)]
    )
    predictions = identify_languages(docs, tagger).collect()
    undetermined_ids = {row.doc_id for row in predictions if row[1:] == ("und", 0, [])}
    assert len(predictions) == docs.count() and undetermined_ids == {
        1,
        2,
        3,
        1001,
        1002,
        1003,
        None,
    }
    assert [row.lang_pred for row in predictions if row.doc_id in (1005, 1008)] == [
        "en"
    ] * 4
    identified_df = drop_unidentified(docs, tagger)
    assert identified_df.columns == docs.columns
    assert {-7, 1005, 1008} <= {row.doc_id for row in identified_df.collect()} - {
        1,
        2,
        3,
        4,
    }
    assert identified_df.filter("doc_id BETWEEN 1 AND 1003").isEmpty()
    assert (
        identify_languages(documents(spark, ROWS_WITHOUT_LETTERS), tagger)
        .first()
        .lang_pred
        == "und"
    )


@pytest.mark.parametrize("rows", [[], ROWS_WITHOUT_LETTERS])
def test_handles_no_usable_training_data(spark, rows):
    assert (
        train_language_tagger(documents(spark, rows, lang=["en"] * len(rows))) is None
    )
    docs = documents(spark, [*rows, (9, "word")])
    assert {row[1:3] for row in identify_languages(docs, None).collect()} == {
        ("und", 0)
    }
    assert [row.doc_id for row in drop_unidentified(docs, None).collect()] == [9]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = predicted_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(read_documents(spark, sample_dir), "doc_id").collect()
    assert len(rows) > 200 and fmean(row.lang_pred == row.lang for row in rows) >= 0.98
