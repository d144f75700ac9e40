import random
from collections import Counter

import numpy as np
import pytest

from logferry.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    random_words,
)


def make_good_or_junk_text(n: int) -> str:
    """Return clean text for even `n`, or one of four synthetic low-quality variants for odd `n`."""
    words = random_words(n, random.Random(n).randrange(30, 300))
    junk_variants = ["!! ".join(words).upper(), " | ".join(words), "### ".join(words)]
    junk_variants.append(f"{words[0]} " * 90)
    return junk_variants[n // 2 % 4] if n % 2 else " ".join(words) + "."


def test_classifies_held_out_documents_and_matches_closed_form_ridge(either):
    stats_df = compute_document_statistics(
        make_documents_df(either, [(n, make_good_or_junk_text(n)) for n in range(400)])
    )
    labels_df = make_labels_df(either, "quality", [(n, 1 - n % 2) for n in range(200)])
    model = fit_quality_model(stats_df, labels_df, penalty=0.1)
    scores = model.score(stats_df).filter("doc_id >= 200").collect()
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scores)

    train_rows = stats_df.filter("key.doc_id < 200").collect()
    x = model.features(np.array([row.statistics for row in train_rows]))
    y = np.array([1 - row.key.doc_id % 2 for row in train_rows])
    expected_weights = np.linalg.lstsq(x.T @ x + 0.1 * np.eye(x.shape[1]), x.T @ y)[0]
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    feature_map = FourierFeatures(
        rng.normal(size=(3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert feature_map(points) @ feature_map(points).T - 1 == pytest.approx(
        kernel, abs=0.04
    )


def test_calibration_curve_matches_isotonic_regression():
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 6, 30)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 30))
    curve = fit_isotonic_curve(list(zip(range(30), counts, positives)))
    expected = [
        max(
            min(positives[a:b].sum() / counts[a:b].sum() for b in range(i + 1, 31))
            for a in range(i + 1)
        )
        for i in range(30)
    ]
    assert np.interp(range(30), *curve) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("given", "score"),
    [
        ([], 0.5),
        ([(9004, 1), (9004, 1), (9005, 0), (9005, 1), (None, 0), (9002, None)], 1.0),
    ],
)
def test_scores_are_defined_for_edge_case_rows_and_degenerate_labels(
    spark, given, score
):
    stats_df = compute_document_statistics(
        make_documents_df(spark, make_edge_case_rows())
    )
    scores_df = fit_quality_model(
        stats_df, make_labels_df(spark, "quality", given)
    ).score(stats_df)
    actual = Counter((row.doc_id, row.score) for row in scores_df.collect())
    assert actual == Counter((doc_id, score) for doc_id, _ in make_edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    stats_df = compute_document_statistics(make_documents_df(spark, []))
    model = fit_quality_model(stats_df, make_labels_df(spark, "quality", [(1, 1)]))
    assert model.score(stats_df).collect() == []
