"""Predict a batch's duration and its risk of losing records before it is sent."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logferry.frames import union_all
from logferry.functions import controller
from logferry.functions.times import timestamp_lit
from logferry.operators.joins import join_dimension
from logferry.operators.links import EVENT_ORDER, to_probe_events
from logferry.operators.ordered import OrderedGroups
from logferry.policy import DEPLOYED_POLICY
from logferry.sources.store import Step
from logferry.sources.tables import Tables

# Long- and short-term lookback window sizes per link, counting both probes and transmissions.
USUAL_EVENTS, RECENT_EVENTS = 120, 7

_MAX_LOG_SECONDS = (
    30.0  # Keeps predictions positive and finite when telemetry has outliers.
)
_RISK_BINS = 1000


def transmission_features(
    probes: DataFrame, transmissions: DataFrame, cutoff: datetime = datetime.max
) -> DataFrame:
    """Build point-in-time `features` for each attempted transmission, using only prior knowledge.

    `is_test` marks rows at or after `cutoff`. `is_train` marks non-test rows whose features don't
    depend on any test row, which prevents leakage into training when a clock jumps backwards.
    """
    has_timing = controller.seconds_per_record().isNotNull()
    transmission_events = transmissions.filter(F.col("attempted") > 0).select(
        "link_id",
        "seq",
        F.lit(controller.TRANSMISSION).alias("kind"),
        (F.col("ts") >= timestamp_lit(cutoff)).alias("is_test"),
        F.log("attempted").alias("size"),
        F.when(has_timing, F.col("seconds")).alias("seconds"),
        (controller.success_rate() < DEPLOYED_POLICY.ok_rate).alias("lossy"),
    )
    is_probe = F.col("kind") == controller.PROBE
    events = union_all([to_probe_events(probes), transmission_events]).distinct()
    signals = events.withColumns(
        {
            "speed": F.log("mbps"),
            "time": F.log("seconds"),
            "timed_size": F.when(F.col("seconds").isNotNull(), F.col("size")),
            "loss": F.col("lossy").cast("double"),
            "outage": F.when(is_probe, F.col("mbps").isNull().cast("double")),
        }
    )
    history = OrderedGroups.of(signals, ["link_id"], EVENT_ORDER).rolling(
        USUAL_EVENTS, _history_columns
    )
    features = F.array(
        *(F.coalesce(value, F.lit(0.0)) for value in _feature_columns().values())
    )
    is_train = (~F.col("is_test") & (F.col("n_earlier_tests") == 0)).alias("is_train")
    return history.filter(~is_probe).select(
        "link_id",
        "seq",
        "is_test",
        is_train,
        "seconds",
        "lossy",
        features.alias("features"),
    )


def _history_columns(window: WindowSpec) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_total(aggregate: Column, n_events: int) -> Column:
        # Subtract running totals, because Spark recomputes a sliding frame for every row.
        running_total = aggregate.over(preceding_window)
        return running_total - F.coalesce(
            F.lag(running_total, n_events).over(window), F.lit(0)
        )

    def rolling_mean(value: Column | str, n_events: int) -> Column:
        return F.try_divide(
            rolling_total(F.sum(value), n_events),
            rolling_total(F.count(value), n_events),
        )

    size = F.col("timed_size")
    columns = {
        "n_earlier": rolling_total(F.count("loss"), USUAL_EVENTS),
        "n_earlier_tests": rolling_total(
            F.count(F.when(F.col("is_test"), 1)), USUAL_EVENTS
        ),
        "usual_size_by_time": rolling_mean(size * F.col("time"), USUAL_EVENTS),
        "usual_size_squared": rolling_mean(size * size, USUAL_EVENTS),
    }
    for name in ("speed", "time", "timed_size", "loss", "outage"):
        columns[f"usual_{name}"] = rolling_mean(name, USUAL_EVENTS)
    recent_window = window.rowsBetween(-RECENT_EVENTS, -1)
    for name in ("speed", "loss", "outage"):
        columns[f"recent_{name}"] = rolling_mean(name, RECENT_EVENTS)
        columns[f"last_{name}"] = F.last(name, ignorenulls=True).over(recent_window)
    return columns


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    Sizes, speeds and times are log-scaled, so differences are ratios to the link's baseline.
    """
    size = F.col("size")
    usual_size = F.col("usual_timed_size")
    usual_time = F.col("usual_time")
    size_delta = size - usual_size
    speed_delta = F.col("last_speed") - F.col("usual_speed")
    covariance = F.col("usual_size_by_time") - usual_size * usual_time
    variance = F.col("usual_size_squared") - usual_size * usual_size
    elasticity = covariance / (
        variance + 0.05
    )  # Regularized for links with low size variance.
    history_weight = F.col("n_earlier") / (F.col("n_earlier") + 10)
    is_new = usual_time.isNull().cast("double")
    return {
        "size": size,
        "usual_speed": F.col("usual_speed"),
        "usual_time": usual_time,
        "trusted_time": usual_time * history_weight,
        "trust": history_weight,
        "larger": size_delta,
        "larger_squared": size_delta * size_delta,
        "larger_by_elasticity": size_delta * elasticity,
        "larger_by_faster": size_delta * speed_delta,
        "faster": speed_delta,
        "slower": F.least(speed_delta, F.lit(0.0)),
        "faster_by_elasticity": speed_delta * elasticity,
        "recently_faster": F.col("recent_speed") - F.col("usual_speed"),
        "is_new": is_new,
        "size_if_new": is_new * size,
        "speed_if_new": is_new * F.col("usual_speed"),
        "trusted_loss": F.col("usual_loss") * history_weight,
        "recent_loss": F.col("recent_loss"),
        "last_loss": F.col("last_loss"),
        "usual_outage": F.col("usual_outage"),
        "recent_outage": F.col("recent_outage"),
        "last_outage": F.col("last_outage"),
    }


def predict_seconds(model: LinearRegressionModel, df: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to the output of `transmission_features`."""
    limit = F.lit(_MAX_LOG_SECONDS)
    seconds = F.exp(F.greatest(F.least("prediction", limit), -limit))
    return model.transform(_vectorize_features(df)).withColumn(
        "predicted_seconds", seconds
    )


def predict_loss(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the record loss probability, to the output of `transmission_features`."""
    return model.transform(_vectorize_features(df)).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def train_duration_model(tables: Tables, step: Step, cutoff: datetime) -> DataFrame:
    """Train the duration model on data before `cutoff` and return predictions for the test set.

    Saves `duration_model` and writes its mean absolute log error to `duration_model_quality`, along
    with that of a baseline that always predicts the link's geometric mean.
    """
    train, test = (
        df.dropna(subset="seconds") for df in _train_test_split(tables, step, cutoff)
    )
    log_seconds = F.log("seconds")
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    model = estimator.fit(_build_training_examples(train, log_seconds))
    step.save("duration_model", model.save)
    predictions = predict_seconds(model, test).select(
        "link_id", "seq", "seconds", "predicted_seconds"
    )

    global_mean = F.lit(train.agg(F.avg(log_seconds)).first()[0])
    link_means = train.groupBy("link_id").agg(F.avg(log_seconds).alias("typical"))
    metrics = join_dimension(
        predictions, link_means, "link_id", salt_by="seq", how="left"
    ).agg(
        F.count("*").alias("n_test"),
        F.avg(F.abs(F.log("predicted_seconds") - log_seconds)).alias("model_error"),
        F.avg(F.abs(F.coalesce("typical", global_mean) - log_seconds)).alias(
            "baseline_error"
        ),
    )
    step.write("duration_model_quality", metrics)
    return predictions


def train_loss_model(tables: Tables, step: Step, cutoff: datetime) -> DataFrame:
    """Train the record loss model on data before `cutoff` and return predictions for the test set.

    Saves `loss_model` and writes its calibration and ranking metrics to `loss_model_quality`.
    """
    train, test = _train_test_split(tables, step, cutoff)
    estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    model = estimator.fit(
        _build_training_examples(train, F.col("lossy").cast("double"))
    )
    step.save("loss_model", model.save)
    predictions = predict_loss(model, test).select("link_id", "seq", "lossy", "risk")
    step.write("loss_model_quality", evaluate_risk_predictions(predictions))
    return predictions


def evaluate_risk_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the share of lossy transmissions, the mean risk and the ROC AUC of binned risks."""
    bins = predictions.groupBy(F.floor(F.col("risk") * _RISK_BINS).alias("bin")).agg(
        F.count_if("lossy").cast("double").alias("n_lossy"),
        F.count_if(~F.col("lossy")).cast("double").alias("n_sound"),
        F.sum("risk").alias("risk"),
    )
    n_negative_below = (
        F.sum("n_sound").over(Window.orderBy("bin")) - F.col("n_sound") / 2
    )
    n_positive = F.sum("n_lossy")
    n_negative = F.sum("n_sound")
    return bins.withColumn("pairs_won", F.col("n_lossy") * n_negative_below).agg(
        (n_positive + n_negative).cast("bigint").alias("n_test"),
        (n_positive / (n_positive + n_negative)).alias("lossy_share"),
        (F.sum("risk") / (n_positive + n_negative)).alias("mean_risk"),
        F.try_divide(F.sum("pairs_won"), n_positive * n_negative).alias(
            "area_under_curve"
        ),
    )


def _train_test_split(
    tables: Tables, step: Step, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Write the `transmission_features` table and split it into training and test sets."""
    features = transmission_features(
        tables.link_probes, tables.link_transmissions, cutoff
    )
    stored_features = step.write("transmission_features", features)
    return stored_features.filter("is_train"), stored_features.filter("is_test")


def _build_training_examples(df: DataFrame, label: Column) -> DataFrame:
    """Build training examples, adding all-zero rows for labels 0 and 1 so any input can be fit."""
    zero_features = F.array_repeat(F.lit(0.0), len(_feature_columns()))
    dummy_rows = df.sparkSession.range(2, numPartitions=1).select(
        zero_features, F.col("id").cast("double")
    )
    return _vectorize_features(
        df.select("features", label.alias("label")).union(dummy_rows)
    )


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("features")))
