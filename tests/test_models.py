"""Tests for the ML models, including evaluation on held-out data."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from logferry import Policy, Tables
from logferry.models import (
    link_clusters,
    link_cost,
    load_forecast,
    transmissions,
    tuning,
)
from logferry.queries import learning
from logferry.queries.common import FIRST_DAY, DEFAULT_TEST_CUTOFF
from tests.building import (
    at_minute,
    make_probe,
    record,
    collect_rows,
    make_transmission,
    values,
)


@pytest.fixture(scope="module")
def sample(spark, data_dir) -> Tables:
    return Tables.from_folder(spark, f"{data_dir}/sf0.1")


def test_link_cost_target_size_requires_two_distinct_sizes_and_positive_slope(
    make_tables,
):
    samples_by_link = {
        1: [(2.0, 10), (3.0, 20)],
        2: [(2.0, 10), (3.0, 10)],
        3: [(3.0, 10), (2.0, 20)],
    }
    rows = [
        make_transmission(link_id, seq, seconds, size, size)
        for link_id, samples in samples_by_link.items()
        for seq, (seconds, size) in enumerate(samples)
    ]
    costs_df = link_cost.fit_link_costs(
        make_tables(link_transmissions=rows * 2).link_transmissions
    )
    assert values(costs_df, *costs_df.columns) == [
        pytest.approx((1, 2, 1.0, 0.1, 30.0)),
        pytest.approx((3, 2, 4.0, -0.1, None)),
    ]


def test_duration_model_beats_link_mean_baseline_and_scores_same_after_reload(
    sample, store
):
    step = store.step(0)
    scored_df = transmissions.train_duration_model(sample, step, DEFAULT_TEST_CUTOFF)
    metrics = step.read("duration_model_quality").first()

    log_durations = defaultdict(list)
    valid_df = sample.link_transmissions.filter(
        "least(attempted, succeeded, seconds) > 0"
    ).distinct()
    for row in collect_rows(valid_df):
        group = row["link_id"] if row["ts"] < DEFAULT_TEST_CUTOFF else "test"
        log_durations[group].append(math.log(row["seconds"]))
    n_test = len(log_durations.pop("test"))
    train_labels = np.concatenate(list(log_durations.values()))
    errors = [
        np.abs(
            np.log(actual)
            - [math.log(predicted), np.mean(log_durations.get(link_id, train_labels))]
        )
        for link_id, actual, predicted in values(
            scored_df, "link_id", "seconds", "predicted_seconds"
        )
    ]
    assert tuple(metrics) == pytest.approx((n_test, *np.mean(errors, axis=0)), rel=1e-2)
    assert len(errors) == n_test and metrics.model_error < 0.65 * metrics.baseline_error

    model = LinearRegressionModel.load(step.folder("duration_model"))
    features_df = step.read("transmission_features").join(
        scored_df, ["link_id", "seq"], "left_semi"
    )
    rescored_df = transmissions.predict_seconds(model, features_df)
    assert values(rescored_df, "predicted_seconds") == values(
        scored_df, "predicted_seconds"
    )


def test_loss_model_meets_auc_and_calibration_thresholds(sample, store):
    step = store.step(0)
    scored_df = transmissions.train_loss_model(sample, step, DEFAULT_TEST_CUTOFF)
    is_lossy, risk = map(np.array, zip(*values(scored_df, "lossy", "risk")))
    auc = np.mean(np.sign(risk[is_lossy][:, None] - risk[~is_lossy]) / 2 + 0.5)
    assert auc > 0.72 and abs(risk.mean() - is_lossy.mean()) < 0.08
    metrics = tuple(step.read("loss_model_quality").first())
    assert metrics == pytest.approx(
        (len(risk), is_lossy.mean(), risk.mean(), auc), abs=2e-3
    )
    assert LogisticRegressionModel.load(step.folder("loss_model")).numClasses == 2


def test_transmission_features_do_not_leak_target_or_future_data(make_tables):
    def build_features(
        seconds: float, succeeded: int, future_mbps: float | None
    ) -> list:
        history = [
            make_transmission(1, seq, 1.0 + seq, 20 + seq, 20) for seq in range(5)
        ]
        perturbed = [
            make_transmission(1, seq, seconds, 20, succeeded) for seq in (5, 6)
        ]
        probes = [make_probe(1, seq) for seq in range(6)] + [
            make_probe(1, 6, future_mbps)
        ]
        tables = make_tables(
            link_probes=probes, link_transmissions=history + perturbed * 2
        )
        features_df = transmissions.transmission_features(
            tables.link_probes, tables.link_transmissions
        )
        return values(features_df, "seq", "features")

    features_a = build_features(1.0, 20, 8.0)
    features_b = build_features(50.0, 3, None)
    assert features_a[:6] == features_b[:6] and features_a[6] != features_b[6]


def test_models_handle_empty_training_set(make_tables, store):
    tables = make_tables(link_transmissions=[make_transmission(1, 0, 2.0, 10, 10)])
    train_args = (tables, store.step(0), at_minute(0))
    [seconds] = values(
        transmissions.train_duration_model(*train_args), "predicted_seconds"
    )
    [risk] = values(transmissions.train_loss_model(*train_args), "risk")
    assert 0 < seconds < math.inf and 0 < risk < 1


def test_clusters_are_compact_and_deterministic(spark, sample, store, data_dir):
    assignments_df = link_clusters.cluster_links(sample, store.step(0))
    rerun_df = learning.cluster_link_profiles(spark, f"{data_dir}/sf0.1")
    assert values(assignments_df, "link_id", "cluster_no") == values(
        rerun_df, "link_id", "cluster_no"
    )

    matrix = np.array(values(assignments_df, "cluster_no", *link_clusters.FEATURES))
    labels, points = matrix[:, 0].astype(int), matrix[:, 1:]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.5 * (points**2).sum()
    cluster_sizes = values(store.latest("link_clusters"), "cluster_no", "n_links")
    assert cluster_sizes == list(enumerate(np.bincount(labels)))


def test_clusters_are_independent_of_partitioning(sample, store):
    profiles_df = store.step(0).write(
        "profiles", link_clusters.build_link_profiles(sample.link_probes)
    )
    single_partition_df, multi_partition_df = (
        link_clusters.assign_clusters(profiles_df.repartition(n)) for n in (1, 7)
    )
    assert values(single_partition_df, "link_id", "cluster_no") == values(
        multi_partition_df, "link_id", "cluster_no"
    )


def test_forecast_rejects_less_than_two_weeks_of_history(sample):
    history_df = load_forecast.hourly_counts(sample.change_log, FIRST_DAY, 13)
    with pytest.raises(ValueError, match="14 days"):
        load_forecast.forecast_hours(history_df, 13, 7)


@pytest.mark.parametrize("n_links", [0, 1, 3])
def test_clustering_handles_few_links_with_identical_profiles(
    make_tables, store, n_links
):
    speeds = [2.0, 8.0] * 10 + [None] * 5
    probes = [
        make_probe(n, seq, mbps)
        for n in range(n_links)
        for seq, mbps in enumerate(speeds)
    ]
    tables = make_tables(link_probes=[*probes, *probes[:3], make_probe(99, 0)])
    assignments_df = link_clusters.cluster_links(tables, store.step(0))
    expected = [
        pytest.approx((n, math.log(4), math.log(2), 0.2, 0)) for n in range(n_links)
    ]
    assert values(assignments_df, *assignments_df.columns) == expected


def test_forecast_beats_table_mean_baseline(sample, store):
    forecast_df = load_forecast.forecast_load(
        sample, store.step(0), FIRST_DAY, DEFAULT_TEST_CUTOFF.date()
    )
    actual, predicted = np.array(values(forecast_df, "n_actual", "n_forecast")).T
    metrics = store.latest("forecast_quality").first()
    assert metrics.model_error == pytest.approx(((actual - predicted) ** 2).sum())
    assert metrics.model_error < 0.75 * metrics.baseline_error and predicted.min() >= 0


def test_forecast_captures_weekly_seasonality_and_ignores_data_after_cutoff(
    make_tables, store
):
    mondays = [datetime(2024, 1, 1, 9, 30) + timedelta(weeks=n) for n in range(4)]
    timestamps = [
        *mondays,
        *mondays,
        None,
        datetime(2020, 1, 1),
        *[datetime(2024, 1, 30, 3)] * 50,
    ]
    tables = make_tables(
        change_log=[record(n, created_at=ts) for n, ts in enumerate(timestamps)]
    )
    train_period = (date(2024, 1, 1), date(2024, 1, 29))
    forecast_df = load_forecast.forecast_load(tables, store.step(0), *train_period)
    rows = values(forecast_df, "hour_start", "n_actual", "n_forecast")
    assert len(rows) == 336
    assert [row for row in rows if row[1] or row[2]] == [
        (datetime(2024, 1, 29, 9), 0, pytest.approx(2)),
        (datetime(2024, 1, 30, 3), 50, 0),
        (datetime(2024, 2, 5, 9), 0, pytest.approx(2)),
    ]


def test_tuning_selects_largest_batch_size_within_target_per_link(make_tables):
    rng = Random(0)
    seconds_per_record = {1: 0.005, 2: 0.1, 3: 0.005}
    sizes = [
        (link_id, seq, rng.randrange(5, 50))
        for link_id in seconds_per_record
        for seq in range(100)
    ]
    tables = make_tables(
        link_probes=[make_probe(1, 0), make_probe(2, 0), make_probe(3, 0, None)],
        link_transmissions=[
            make_transmission(link_id, seq, 1 + seconds_per_record[link_id] * n, n, n)
            for link_id, seq, n in sizes
        ],
    )
    candidate_policies = {
        n: Policy(1e3, min_size=n - 1, max_size=n, initial_size=n)
        for n in (29, 500, 900)
    }
    policies_df = tuning.learn_policies(
        tables, candidate_policies, cutoff=at_minute(80)
    )
    columns = ("link_id", "policy_id", "max_size", "test_records", "test_slow_share")
    assert values(policies_df, *columns) == [
        (1, 500, 500, 20 * 500, 0),
        (2, 29, 29, 20 * 29, 0),
        (3, 0, 150, 0, None),
    ]


def test_learned_policies_have_lower_slow_batch_rate_than_deployed_policy(
    spark, data_dir
):
    policies_df = learning.learn_link_policy(spark, f"{data_dir}/sf0.1").filter(
        "test_batches > 0"
    )
    columns = ("test_batches", "test_slow_share", "deployed_test_slow_share")
    n_batches, slow_share, deployed_slow_share = np.array(
        values(policies_df, *columns)
    ).T
    assert np.average(slow_share, weights=n_batches) < np.average(
        deployed_slow_share, weights=n_batches
    )
