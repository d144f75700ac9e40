"""Forecast the hourly number of changes per business table.

A forecast is the product of three factors: the daily total across all tables, from a linear trend
with weekday seasonality; the table's share of all changes; and the hour's share of the table's
daily volume. Low-volume tables have too little data for a reliable hourly profile, so each table's
profile is shrunk towards the global one.
"""

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.frames import total
from logferry.functions.times import timestamp_lit, interval_lit
from logferry.sources.store import Step
from logferry.sources.tables import Tables

# Weight of the global hourly profile, as a pseudo-count added to each table's own changes.
PRIOR_CHANGES = 500
# Two weeks of history are needed to separate the trend from weekday seasonality.
MIN_TRAIN_DAYS = 14


def hourly_counts(change_log: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Count changes (`n_actual`) per table and hour since `first_day` (`hour_no`) for `n_days`."""
    day_no = F.date_diff(F.col("created_at").cast("date"), F.lit(first_day))
    start = datetime.combine(first_day, time())
    created_at = F.col("created_at")
    in_range = (created_at >= timestamp_lit(start)) & (
        created_at < timestamp_lit(start + timedelta(days=n_days))
    )
    return (
        change_log.filter(in_range & F.col("table_id").isNotNull())
        .groupBy("table_id", (day_no * 24 + F.hour(created_at)).alias("hour_no"))
        .agg(F.count("*").alias("n_actual"))
    )


def forecast_hours(
    history: DataFrame, n_train_days: int, n_days_ahead: int
) -> DataFrame:
    """Compute `n_forecast` for each future hour from the `hourly_counts` of the training period.

    `n_flat` is the table's mean hourly count, included as a baseline.
    """
    if n_train_days < MIN_TRAIN_DAYS:
        raise ValueError(
            f"A forecast needs {MIN_TRAIN_DAYS} days of history, not {n_train_days}"
        )
    # Collects only one value per training hour, regardless of the number of tables and changes.
    totals = np.zeros(n_train_days * 24)
    for hour_no, n_changes in history.groupBy("hour_no").sum("n_actual").collect():
        totals[hour_no] = n_changes
    by_day_and_hour = totals.reshape(n_train_days, 24) / max(totals.sum(), 1)
    day_shares = _forecast_daily_series(by_day_and_hour.sum(axis=1), n_days_ahead)
    global_profile = F.lit(by_day_and_hour.sum(axis=0).tolist())

    hour = F.col("hour_no") % 24
    per_table = history.groupBy("table_id").agg(
        F.sum("n_actual").alias("n_train"),
        F.array(
            *(total(F.when(hour == h, F.col("n_actual"))) for h in range(24))
        ).alias("by_hour"),
    )
    future_hours = F.sequence(
        F.lit(n_train_days * 24), F.lit((n_train_days + n_days_ahead) * 24 - 1)
    )
    n_train = F.col("n_train")
    smoothed_count = F.col("by_hour")[hour] + global_profile[hour] * PRIOR_CHANGES
    hour_share = smoothed_count / (n_train + PRIOR_CHANGES)
    day_share = F.lit(day_shares.tolist())[
        F.expr("hour_no div 24").cast("int") - n_train_days
    ]
    return per_table.withColumn("hour_no", F.explode(future_hours)).select(
        "table_id",
        "hour_no",
        (n_train * day_share * hour_share).alias("n_forecast"),
        (n_train / (n_train_days * 24)).alias("n_flat"),
    )


def forecast_load(
    tables: Tables, step: Step, first_day: date, cutoff: date, n_days_ahead: int = 14
) -> DataFrame:
    """Train on the days before `cutoff` and return the forecast alongside the actual counts.

    Writes the squared errors of the forecast and the per-table mean baseline to `forecast_quality`.
    """
    n_train_days = (cutoff - first_day).days
    counts = step.write(
        "hourly_changes",
        hourly_counts(tables.change_log, first_day, n_train_days + n_days_ahead),
    )
    history = counts.filter(F.col("hour_no") < n_train_days * 24)
    comparison = (
        forecast_hours(history, n_train_days, n_days_ahead)
        .join(counts, ["table_id", "hour_no"], "left")
        .fillna({"n_actual": 0})
    )
    errors = (
        total(F.pow(F.col(prediction_col) - F.col("n_actual"), 2)).alias(error_col)
        for prediction_col, error_col in (
            ("n_forecast", "model_error"),
            ("n_flat", "baseline_error"),
        )
    )
    step.write("forecast_quality", comparison.agg(*errors))
    hour_start = timestamp_lit(datetime.combine(first_day, time())) + interval_lit(
        hours=1
    ) * F.col("hour_no")
    return comparison.select(
        "table_id", hour_start.alias("hour_start"), "n_actual", "n_forecast"
    )


def _forecast_daily_series(daily_values: np.ndarray, n_days_ahead: int) -> np.ndarray:
    """Extrapolate a daily series using a linear trend with multiplicative weekday seasonality."""
    days = np.arange(len(daily_values) + n_days_ahead)
    train_days = days[: len(daily_values)]
    weekday = days % 7
    # Fit the trend to a 7-day moving average so that weekday seasonality can't bias the slope.
    moving_avg = np.convolve(daily_values, np.full(7, 1 / 7), mode="valid")
    trend = np.polyval(np.polyfit(train_days[3:-3], moving_avg, 1), days).clip(min=0)
    observed, expected = (
        np.bincount(weekday[train_days], values)
        for values in (daily_values, trend[train_days])
    )
    weekday_factors = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
    return (trend * weekday_factors[weekday])[len(daily_values) :]
