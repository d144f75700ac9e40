"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-width
linear model. Its normal equations are sums over rows, so they are aggregated across partitions and
all labels are used. Isotonic regression then maps ridge scores to probabilities. It is fitted on
leave-one-out scores, which have a closed form for ridge regression, so no holdout set is needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.corpus import KEY_SCHEMA, select_keyed_texts, clean_labels
from logferry.llm.matrices import as_lists, as_matrix, sum_matrices
from logferry.llm.text_statistics import STATISTICS, text_statistics
from logferry.llm.words import split_batches_by_bytes
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize

_STEPS_PER_UNIT = (
    1000  # Calibration bins per unit of ridge score, over the range -1 to 2.
)
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose dot product approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on the features, and a monotonic curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `key` for each row of `compute_document_statistics`."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                ridge_scores = (
                    self.features(as_matrix(batch["statistics"])) @ self.weights
                )
                scores = np.interp(ridge_scores, self.knots, self.chances)
                yield pa.record_batch({"key": batch["key"], "score": scores})

        scored = doc_stats.mapInArrow(score_batches, f"{KEY_SCHEMA}, score double")
        return scored.select("key.doc_id", "score", "key")


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's `key` and `statistics`, so fitting and scoring read the texts once.

    Statistics depend only on the text and cover all of it. Null, empty and blank texts have the
    same statistics, and therefore the same score. Duplicate rows and rows with a null id are
    preserved. Other columns are ignored, and empty input returns no rows.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            statistics = as_lists(text_statistics(batch["text"]))
            yield pa.record_batch({"key": batch["key"], "statistics": statistics})

    doc_stats = select_keyed_texts(docs).mapInArrow(
        compute_batch_statistics, f"{KEY_SCHEMA}, statistics array<double>"
    )
    return materialize(doc_stats, "statistics")


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 1.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of `labels.quality` (0 or 1, joined on `doc_id`) on all labelled documents.

    `bandwidth` is the kernel width, in standard deviations per statistic. Null and conflicting
    labels are ignored. If there are no labels, every score is 0.5.
    """
    valid_labels = clean_labels(labels, "quality")
    joined = join_lookup(
        doc_stats.select("key.doc_id", "statistics"), valid_labels, "doc_id"
    )
    examples = materialize(joined.select("statistics", "label"), "examples")
    features = _sample_fourier_features(examples, n_features, bandwidth, seed)

    def compute_normal_equations(rows: pa.RecordBatch) -> np.ndarray:
        sums = 0
        for batch in _slice_batches([rows]):
            x = features(as_matrix(batch["statistics"]))
            sums += np.column_stack([x.T @ x, x.T @ batch["label"].to_numpy()])
        return sums

    sums = sum_matrices(
        examples, compute_normal_equations, (n_features + 1, n_features + 2)
    )
    # Avoid `inv` and `solve`: OpenBLAS 0.3.30 deadlocks in them once the process has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, :-1])
    inverse = eigenvectors / (np.maximum(eigenvalues, 0) + penalty) @ eigenvectors.T
    weights = inverse @ sums[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            x = features(as_matrix(batch["statistics"]))
            y = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", x @ inverse, x)
            ridge_scores = np.clip((x @ weights - leverage * y) / (1 - leverage), -1, 2)
            yield pa.record_batch(
                {"step": np.round(ridge_scores * _STEPS_PER_UNIT), "label": y}
            )

    score_bins = examples.mapInArrow(
        score_leave_one_out, "step double, label int"
    ).groupBy("step")
    counts = sorted(score_bins.agg(F.count("*"), F.sum("label")).collect())
    curve = fit_isotonic_curve(
        [(step / _STEPS_PER_UNIT, n, n_positive) for step, n, n_positive in counts]
    )
    return QualityModel(features, weights, *curve)


def fit_isotonic_curve(
    counts: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on sorted (score, row count, positive count) tuples.

    Returns the x and y values of a curve that is constant within each pool and linear between pools.
    """
    pools = []
    for score, n, n_positive in counts or [(0.0, 2, 1)]:
        low = score
        while pools and pools[-1][3] * n >= n_positive * pools[-1][2]:
            low, _, prev_n, prev_n_positive = pools.pop()
            n, n_positive = n + prev_n, n_positive + prev_n_positive
        pools.append((low, score, n, n_positive))
    points = {
        knot: n_positive / n
        for low, high, n, n_positive in pools
        for knot in (low, high)
    }
    return np.array(list(points)), np.array(list(points.values()))


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    """Sample random frequencies, scaled by each statistic's standard deviation in the examples."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        x = as_matrix(batch["statistics"])
        return np.stack([(x**power).sum(axis=0) for power in range(3)])

    sums = sum_matrices(examples, compute_moments, (3, len(STATISTICS)))
    _, mean, mean_square = sums / np.maximum(sums[0], 1)
    # Floor the variance so a near-constant statistic doesn't turn other documents into outliers.
    std = np.sqrt(np.maximum(mean_square - mean**2, 0.05**2))
    length_scale = std * bandwidth * math.sqrt(len(STATISTICS))
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTICS), n_features)) / length_scale[:, None]
    )
    return FourierFeatures(frequencies, rng.uniform(0, 2 * math.pi, n_features))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)
