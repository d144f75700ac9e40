"""Column expressions for the controller that adapts a link's batch size to its telemetry.

The controller uses additive increase, multiplicative decrease (AIMD). The batch size grows while
batches finish well within the target time, and shrinks when they lose records or run long, in
proportion to the deviation. The measured speed only determines whether the link may transmit.

Doubles are rounded up to whole records, so the order of floating-point operations affects the
result: `1 - 0.85` is not `0.15`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logferry.policy import Settings

UNSET = -1.0
PROBE, TRANSMISSION = (
    0,
    1,
)  # Telemetry event kinds, in the order they occur within one `seq`.

# Controller constants: unit conversion, minimum probe duration, and the loss and slack gains.
BYTES_PER_MEGABIT = 131072
MIN_PROBE_SECONDS = 0.001
LOSS_GAIN = 1.5
SLACK_GAIN = 1.2


def is_valid_probe() -> Column:
    """Return true if a probe succeeded with a usable measurement; never null."""
    has_measurement = (F.col("seconds") > MIN_PROBE_SECONDS) & (F.col("n_bytes") > 0)
    return F.coalesce(F.col("ok") & has_measurement, F.lit(False))


def probe_mbps() -> Column:
    """Return a probe's speed in binary megabits per second, or null if the probe is invalid."""
    return F.when(
        is_valid_probe(), F.col("n_bytes") / BYTES_PER_MEGABIT / F.col("seconds")
    )


def success_rate() -> Column:
    """Return the fraction of attempted records that were delivered, or null if none were tried."""
    return F.when(F.col("attempted") > 0, F.col("succeeded") / F.col("attempted"))


def seconds_per_record() -> Column:
    """Return the time per delivered record, so that record loss doesn't make a link look fast."""
    has_timing = (
        (F.col("attempted") > 0) & (F.col("succeeded") > 0) & (F.col("seconds") > 0)
    )
    return F.when(has_timing, F.col("seconds") / F.col("succeeded"))


def update_ema(ema: Column, sample: Column, alpha: Column) -> Column:
    """Update an exponential moving average (EMA) with a sample. The first sample initializes it."""
    return F.when(ema == UNSET, sample).otherwise(sample * alpha + ema * (1 - alpha))


def next_speed_ema(ema_mbps: Column, mbps: Column, policy: Settings) -> Column:
    """Update the speed EMA after a probe. A failure resets it to 0, so that recovery is gradual."""
    return F.coalesce(update_ema(ema_mbps, mbps, policy["speed_alpha"]), F.lit(0.0))


def next_duration_ema(ema_seconds: Column, sample: Column, policy: Settings) -> Column:
    """Update the time-per-record EMA after a transmission. A null sample leaves it unchanged."""
    return F.coalesce(
        update_ema(ema_seconds, sample, policy["duration_alpha"]), ema_seconds
    )


def decide_batch_size(
    size: Column, ema_seconds: Column, rate: Column, policy: Settings
) -> Column:
    """Return a struct of `action` and `batch_size` after a transmission, given the updated EMA."""
    load = ema_seconds * size / policy["target_seconds"]

    def build_decision(action: str, new_size: Column = size) -> Column:
        return F.struct(
            F.lit(action).alias("action"), new_size.cast("int").alias("batch_size")
        )

    def to_record_count(amount: Column) -> Column:
        return F.ceil(F.least(amount, policy["max_size"]))

    def decrease_size(severity: Column) -> Column:
        reduction = to_record_count(size * (1 - policy["keep_factor"]) * severity)
        return F.greatest(size - reduction, policy["min_size"])

    loss_severity = 1 + (1 - rate / policy["ok_rate"]) * LOSS_GAIN
    slack = F.try_divide(policy["under_factor"], load) * SLACK_GAIN
    increased_size = F.least(
        size + to_record_count(policy["grow_step"] * slack), policy["max_size"]
    )
    return (
        F.when(rate.isNull(), build_decision("skip"))
        .when(ema_seconds == UNSET, build_decision("cold"))
        .when(
            rate < policy["ok_rate"],
            build_decision("loss", decrease_size(loss_severity)),
        )
        .when(
            load > policy["over_factor"],
            build_decision("slow", decrease_size(load / policy["over_factor"])),
        )
        .when(load < policy["under_factor"], build_decision("grow", increased_size))
        .otherwise(build_decision("hold"))
    )


def build_state(ema_mbps: Column, ema_seconds: Column, batch_size: Column) -> Column:
    return F.struct(
        ema_mbps.alias("ema_mbps"),
        ema_seconds.alias("ema_seconds"),
        batch_size.alias("batch_size"),
    )


def initial_state(policy: Settings) -> Column:
    return build_state(F.lit(UNSET), F.lit(UNSET), policy["initial_size"])


def next_state(state: Column, event: Column, policy: Settings) -> Column:
    """Apply a telemetry event with `kind`, `mbps`, `success_rate` and `seconds_per_record`."""
    speed = state["ema_mbps"]
    duration = state["ema_seconds"]
    size = state["batch_size"]
    new_duration = next_duration_ema(duration, event["seconds_per_record"], policy)
    new_size = decide_batch_size(size, new_duration, event["success_rate"], policy)[
        "batch_size"
    ]
    return F.when(
        event["kind"] == PROBE,
        build_state(next_speed_ema(speed, event["mbps"], policy), duration, size),
    ).otherwise(build_state(speed, new_duration, new_size))
