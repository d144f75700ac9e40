"""Model the batch duration on each link as a fixed overhead plus a per-record time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.policy import DEPLOYED_POLICY

# Below this per-record time, the estimated target batch size would be dominated by noise.
MIN_RECORD_SECONDS = 1e-6


def fit_link_costs(
    transmissions: DataFrame, target_seconds: float = DEPLOYED_POLICY.target_seconds
) -> DataFrame:
    """Fit a least-squares regression of duration on batch size per link, using loss-free batches.

    Links with fewer than two distinct batch sizes are dropped. `target_size` is the batch size at
    which the predicted duration equals `target_seconds`.
    """
    loss_free = transmissions.filter(
        "attempted > 0 AND succeeded = attempted AND seconds > 0"
    )
    samples = loss_free.select("link_id", "seq", "seconds", "attempted").distinct()
    regressions = samples.groupBy("link_id").agg(
        F.count("*").alias("n_samples"),
        F.regr_intercept("seconds", "attempted").alias("overhead_seconds"),
        F.regr_slope("seconds", "attempted").alias("record_seconds"),
        (F.min("attempted") < F.max("attempted")).alias("is_determined"),
    )
    record_seconds = F.col("record_seconds")
    target_size = (target_seconds - F.col("overhead_seconds")) / record_seconds
    return (
        regressions.filter("is_determined")
        .drop("is_determined")
        .withColumn(
            "target_size", F.when(record_seconds > MIN_RECORD_SECONDS, target_size)
        )
    )
