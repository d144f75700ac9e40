"""Queries that train models of link behavior and change volume."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logferry.models.link_clusters import cluster_links
from logferry.models.link_cost import fit_link_costs
from logferry.models.load_forecast import forecast_load
from logferry.models.transmissions import train_duration_model, train_loss_model
from logferry.models.tuning import learn_policies, tune_smoothing
from logferry.plans.links import load_policies
from logferry.queries.common import FIRST_DAY, DEFAULT_TEST_CUTOFF, init_job
from logferry.sources.tables import Source, Tables


def fit_link_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each link's per-batch and per-record time, and the batch size for the time target."""
    return fit_link_costs(Tables.of(spark, source).link_transmissions)


def tune_speed_smoothing(spark: SparkSession, source: Source) -> DataFrame:
    """Find the smoothing factor that best predicts each link's next speed."""
    return tune_smoothing(Tables.of(spark, source).link_probes)


def learn_link_policy(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    cutoff: datetime = DEFAULT_TEST_CUTOFF,
) -> DataFrame:
    """Write and return the best controller settings per link, evaluated on data after `cutoff`."""
    tables, step = init_job(spark, source, out)
    learned_policies = learn_policies(tables, load_policies(tables, step), cutoff)
    return step.write("learned_policies", learned_policies)


def predict_transmission_seconds(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    cutoff: datetime = DEFAULT_TEST_CUTOFF,
) -> DataFrame:
    """Train and save the duration model, and return predictions for batches after `cutoff`."""
    return train_duration_model(*init_job(spark, source, out), cutoff)


def predict_transmission_loss(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    cutoff: datetime = DEFAULT_TEST_CUTOFF,
) -> DataFrame:
    """Train and save the loss model, and return the predicted risk for batches after `cutoff`."""
    return train_loss_model(*init_job(spark, source, out), cutoff)


def cluster_link_profiles(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Cluster links into four groups by speed, stability and failure rate."""
    return cluster_links(*init_job(spark, source, out))


def forecast_change_load(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    first_day: date = FIRST_DAY,
    cutoff: datetime = DEFAULT_TEST_CUTOFF,
) -> DataFrame:
    """Return forecast and actual hourly changes per business table for two weeks from `cutoff`."""
    return forecast_load(*init_job(spark, source, out), first_day, cutoff.date())
