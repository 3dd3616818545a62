"""Check text statistics against pure Python and robust covariance against known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dewline.llm import robust_covariance
from dewline.llm.quality import evaluate_quality, text_statistics
from dewline.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.llm import corpus
from tests.llm.corpus import random_text, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#é\t"], [9, 3, 1], k=n)) for n in range(120)
    ]
    rows = [
        *enumerate(texts + ["a " * 8, "a " * 9, "a\r\na\n \n \na"]),
        *corpus.edge_case_documents(),
    ]
    stats_df = corpus.make_documents_df(spark, rows).select(
        "doc_id", text_statistics(F.col("text"))
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert corpus.to_multiset(
        stats_df.select(*columns).collect()
    ) == corpus.to_multiset(expected)


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-3)


@pytest.mark.parametrize("broadcast_groups", [0, 10])
def test_estimate_is_robust_to_clustered_outliers(
    cramped, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(11)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 1500)
    # These points are in the typical range on each axis but violate the correlation.
    outliers = rng.normal([6.5, -6.5], 0.3, (400, 2))
    rows = [(1, point.tolist()) for point in np.vstack([inliers, outliers])] + [
        (2, [0.0, 0.0])
    ]
    points_df = corpus.make_df(cramped, rows, "group long, point array<double>")
    model = fit_robust_covariance(points_df, [0.01, 0.01])

    ((_, estimate),) = model.estimates.collect()
    center = np.array([estimate.m0, estimate.m1])
    whitening = np.array([[estimate.w0_0, 0], [estimate.w1_0, estimate.w1_1]])
    assert center == pytest.approx([5, -5], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, abs=0.12)
    for row in model.with_distance(
        points_df, F.col("group"), "point", "distance"
    ).collect():
        expected = np.square(whitening @ (row.point - center)).sum()
        assert row.distance == (pytest.approx(expected) if row.group == 1 else None)


def test_multivariate_normal_distances_follow_chi_square_distribution(spark):
    rng = np.random.default_rng(23)
    rows = [
        (0, p.tolist())
        for p in rng.normal(size=(4000, 5)) @ rng.normal(size=(5, 5)) + 7
    ]
    points_df = corpus.make_df(spark, rows, "group long, point array<double>")
    model = fit_robust_covariance(points_df, [0.001] * 5)
    distances = model.with_distance(
        points_df, F.col("group"), "point", "distance"
    ).toArrow()["distance"]
    expected = [chi_square_quantile(probability, 5) for probability in (0.1, 0.5, 0.9)]
    assert np.quantile(distances, [0.1, 0.5, 0.9]) == pytest.approx(expected, rel=0.07)


def test_rejects_low_quality_documents_using_per_group_baselines(spark):
    rng = random.Random(12)

    def uppercase_text():
        return random_text(rng, rng.randint(60, 120)).upper()

    clean = [(random_text(rng, rng.randint(40, 200)), "xx", "calm") for _ in range(80)]
    clean += [(uppercase_text(), "xx", None) for _ in range(30)]
    clean += [(clean[0][0], "xx", "calm")] * 100 + [
        (random_text(rng, 90), None, "tiny source")
    ]
    # Synthetic text, deliberately corrupted for this test.
    corrupted = [
        uppercase_text(),
        random_text(rng, 60).replace(" ", "### "),
        random_text(rng, 60).replace(" ", "0123 "),
    ]
    corrupted += [random_text(rng, 19), random_text(rng, 10) * 9, None, ""]
    low_quality = [(text, "xx", "calm") for text in corrupted] + [
        (corrupted[1], "yy", "tiny source")
    ]
    spam = random_text(rng, 400).replace(" ", " | ")
    low_quality += [(f"{spam} {'o' * n}", "xx", "calm") for n in range(1, 201)]
    rows = [(1, *row) for row in clean] + [(None, *row) for row in low_quality]
    verdicts = evaluate_quality(
        corpus.with_conflicting_columns(corpus.make_df(spark, rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert Counter((row.doc_id, row.base_failed, row.kept) for row in verdicts) == {
        (1, False, True): len(clean),
        (None, False, False): 204,
        (None, True, False): 4,
    }


@pytest.mark.parametrize("n_documents", [0, 1])
def test_tiny_corpus_uses_only_base_rules(spark, n_documents):
    rows = [(1, random_text(random.Random(13), 50), "xx", "calm")] * n_documents
    verdicts = evaluate_quality(corpus.make_df(spark, rows, DOCUMENTS_SCHEMA)).collect()
    assert [(row.distance, row.kept) for row in verdicts] == [
        (None, True)
    ] * n_documents
