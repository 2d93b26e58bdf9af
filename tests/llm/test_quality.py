"""Test quality classifier generalisation and the shrinkage of hierarchical site priors."""

import math
from collections import defaultdict
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cinefold.llm.corpus import read_corpus_table, read_documents
from cinefold.llm.quality import host_and_path, score_quality, with_site_priors
from cinefold.llm.queries import page_quality, quality_scores
from tests.llm.corpora import make_edge_case_rows, documents, generate_text

LEVELS = ("source", "lang")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def compute_priors(spark, rows) -> dict:
    scores_df = spark.createDataFrame(
        rows, "host string, path string, text_score double"
    )
    return {
        row[:3]: row.site_prior
        for row in with_site_priors(scores_df, ["host", "path"]).collect()
    }


def make_site_rows(host, path, n_good: int, n_bad: int) -> list[tuple]:
    return (
        [(host, path, 1.0)] * n_good + [(host, path, 0.0)] * n_bad + [(host, path, 0.5)]
    )


def test_sparse_sites_shrink_toward_their_parents(strained):
    priors = compute_priors(
        strained,
        make_site_rows("good", "a", 95, 5)
        + make_site_rows("good", "spam", 2, 28)
        + make_site_rows("good", "new", 0, 0)
        + make_site_rows("bad", "a", 5, 95)
        + make_site_rows("bad", "new", 0, 0)
        + make_site_rows("small", "a", 0, 1)
        + make_site_rows(None, None, 0, 0),
    )
    by_site = {key[:2]: value for key, value in priors.items() if key[2] == 0.5}
    assert by_site[None, None] == pytest.approx(105.5 / 238)
    assert by_site["bad", "a"] < by_site["small", "a"] < by_site[None, None]
    assert by_site["bad", "new"] < 0.1 and by_site["good", "new"] > 0.7
    assert by_site["good", "spam"] < 0.2 and by_site["good", "a"] > 0.9


def test_identical_sites_get_global_mean_as_prior(spark):
    rows = [
        row
        for host in "abc"
        for path in "xy"
        for row in make_site_rows(host, path, 20, 20)
    ]
    assert list(compute_priors(spark, rows).values()) == pytest.approx([0.5] * 18)


def reference_priors(rows: list[tuple]) -> list[float]:
    """Compute the prior for each `(host, path, text_score)` row from all within-site row pairs."""
    global_mean = fmean(row[2] for row in rows)
    means = {(): global_mean}
    priors = [global_mean] * len(rows)
    for depth in (1, 2):
        scores_by_site = defaultdict(list)
        covariance = 0.0
        variance = 0.0
        for row in rows:
            scores_by_site[row[:depth]].append(row[2])
        for key, scores in scores_by_site.items():
            mean, weight = means[key[:-1]], math.log(len(scores))
            products = [(a - mean) * (b - mean) for a, b in permutations(scores, 2)]
            covariance += weight * fmean(products or [0])
            variance += weight * mean * (1 - mean)
        strength = max(1 / max(covariance / variance, 1e-9) - 1, 1)
        for key, scores in scores_by_site.items():
            means[key] = (sum(scores) + strength * means[key[:-1]]) / (
                len(scores) + strength
            )
        for n, row in enumerate(rows):
            scores = scores_by_site[row[:depth]]
            priors[n] = (sum(scores) - row[2] + strength * priors[n]) / (
                len(scores) - 1 + strength
            )
    return priors


def test_posteriors_match_reference_and_site_prior_decides_ambiguous_text(spark):
    # Synthetic sites. The ambiguous text is labelled good and bad equally often.
    ambiguous_text = (
        f"{generate_text(1, 30)} {generate_text(2, 30).replace(' ', '### ')}"
    )
    pages = [
        (f"http://good.example/{n % 3}/x", generate_text(n, 60), 1) for n in range(40)
    ]
    pages += [
        (url.replace("good", "bad"), text.replace(" ", "### "), 0)
        for url, text, _ in pages
    ]
    pages += [(f"http://host{n}.example/a/x", ambiguous_text, n % 2) for n in range(20)]
    pages += [
        (f"http://{host}.example/0/x", ambiguous_text, None) for host in ("good", "bad")
    ]
    urls, texts, label_values = zip(*pages)
    docs = documents(spark, enumerate(texts), url=urls)
    scored = score_quality(
        docs, labels(spark, list(enumerate(label_values))), host_and_path(F.col("url"))
    )
    scored = sorted(scored.collect())
    expected = reference_priors(
        [(*urls[row.doc_id].split("/")[2:4], row.text_score) for row in scored]
    )
    assert [row.site_prior for row in scored] == pytest.approx(expected)
    odds = [
        p / (1 - p) * row.text_score / (1 - row.text_score)
        for p, row in zip(expected, scored)
    ]
    assert [row.score for row in scored] == pytest.approx(
        [o / (1 + o) for o in odds], abs=1e-6
    )
    assert scored[-2].text_score == scored[-1].text_score
    assert scored[-2].keep and not scored[-1].keep


def test_word_features_alone_can_reject_a_document(spark):
    def make_text(n: int) -> str:
        keyword = ["casino", "garden", "payday", "meadow", "prizes", "forest"][n % 6]
        return f"{generate_text(n, 40)} {keyword} {generate_text(n + 1000, 40)}"

    docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    scored = score_quality(
        docs, labels(spark, [(n, n % 2) for n in range(300)]), [], 0.5, 200
    )
    assert all(
        row.keep == row.doc_id % 2 for row in scored.filter("doc_id >= 300").collect()
    )


def test_every_sample_page_is_scored_by_url(spark, sample_dir):
    scored = page_quality(spark, sample_dir).collect()
    assert len(scored) == read_corpus_table(spark, sample_dir, "pages").count()
    assert {row.keep for row in scored} == {True, False}


def test_held_out_accuracy(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    docs = read_documents(spark, sample_dir)
    levels = list(map(F.col, LEVELS))
    scored = score_quality(docs, labels_df.filter("doc_id % 3 > 0"), levels)
    held_out = scored.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert fmean(row.keep == bool(row.quality) for row in held_out) >= 0.96


def test_every_sample_document_is_scored(spark, sample_dir):
    scores = [row.score for row in quality_scores(spark, sample_dir).collect()]
    assert len(scores) == read_documents(spark, sample_dir).count()
    assert 0 <= min(scores) < 0.5 < max(scores) <= 1


@pytest.mark.parametrize("labelled", [0, 40])
def test_edge_case_rows(spark, labelled):
    examples = [
        (n, generate_text(n, 60).replace(" ", " " if n % 2 else "### "))
        for n in range(40)
    ]
    rows = examples + make_edge_case_rows()
    label_rows = [(n, n % 2) for n in range(labelled)] + [
        (1, 1),
        (None, 1),
        (3, None),
        (9999, 0),
    ]
    docs = documents(spark, rows, lang=[None] * len(rows))
    scored = score_quality(
        docs, labels(spark, label_rows), list(map(F.col, LEVELS))
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in (1001, 1002, 1003)} == {0}
    assert all(
        row.keep == (row.doc_id % 2 == 1)
        for row in scored
        if row.doc_id in range(labelled)
    )


def test_empty_input(spark):
    assert (
        score_quality(
            documents(spark, []), labels(spark, []), [F.col("source")]
        ).collect()
        == []
    )


def test_extracts_host_and_path_from_url(spark):
    urls = [
        "https://News.example.org/de/12?x=1",
        "http://example.org/top",
        "not a url",
        None,
    ]
    pages = documents(spark, enumerate(urls)).orderBy("doc_id")
    levels = pages.select(host_and_path(F.col("text")))
    expected = [
        ("news.example.org", "de"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
    assert list(map(tuple, levels.collect())) == expected
