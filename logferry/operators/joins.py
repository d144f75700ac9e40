"""Join helpers that handle skewed keys and tables that outgrow the broadcast threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.frames import estimate_source_bytes
from logferry.operators.ordered import get_slice_rows
from logferry.sources.scratch import materialize

# A DataFrame is broadcast only if the total size of its sources is within this threshold.
BROADCAST_BYTES_SETTING = "spark.logferry.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

_N_SALTS = 16
_FILTER_WORDS = 2**20
_MIN_ROW_BYTES = (
    16  # Minimum row size counted against the threshold, regardless of compression.
)
_MAX_HOT_KEYS = 10_000  # Any key beyond this limit has less than 0.01% of the rows.


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_by: str | None,
    how: str = "inner",
) -> DataFrame:
    """Join to a much smaller dimension table with one row per key, such as the branches.

    The dimension is broadcast if it is small enough. Otherwise it is replicated once per salt, and
    `df` is salted by hashing the `salt_by` column; pass None if `df` is also unique by key.
    Adaptive query execution (AQE) splits any remaining oversized partitions, but is not sufficient
    alone: it is disabled in stateful streams, and misses hot keys whose rows compress well.
    """
    if is_broadcastable(dimension):
        return df.join(F.broadcast(dimension), key, how)
    if salt_by is None:
        return df.join(dimension, key, how)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_N_SALTS)))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_N_SALTS - 1)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: str | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise rows are counted per key, and each hot
    key (one with more rows than the slice size) gets one salt per slice. The salt comes from the
    `salt_by` column if given, or else the partition id. Only hot keys' lookup rows are replicated.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    hot_keys = F.broadcast(_find_hot_keys(df, key))
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salt_source = F.hash(salt_by) if salt_by else F.spark_partition_id()
    # Null keys never match, so their rows can be spread across any partitions.
    salt = F.when(F.isnull(key), salt_source).otherwise(F.pmod(salt_source, n_salts))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_n_salts")
    replicated = (
        lookup.join(hot_keys, key, "left")
        .withColumn("_salt", all_salts)
        .drop("_n_salts")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the total size of the DataFrame's sources is within the threshold."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_derived(df: DataFrame, derived: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join wide rows, such as message bodies, to a few narrow rows derived from large tables.

    Unless `df` is small, `derived` is materialized to measure its actual size, then broadcast if it
    fits, which avoids shuffling the wide rows.
    """
    if is_broadcastable(df):
        return df.join(derived, list(keys))
    return df.join(broadcast_if_few_rows(materialize(derived, "derived")), list(keys))


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but also check the row count, as tiny files can hold many rows."""
    is_small = is_broadcastable(
        df
    ) and df.count() * _MIN_ROW_BYTES <= _get_broadcast_threshold(df)
    return F.broadcast(df) if is_small else df


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate grouped by the join key.

    Without the rebalance hint, Spark reuses the aggregate's partitioning for the join and cannot
    split skewed partitions.
    """
    return df.join(aggregated.hint("rebalance"), key, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str = "record_id"
) -> DataFrame:
    """Prefilter the input of an outer or anti join, keeping at least the rows matching `keys_df`.

    Such joins cannot broadcast their preserved side, so even a few deliveries would shuffle every
    id of a large inbox. If `df` is large and `keys_df` is small, a broadcast semi join filters `df`
    during the scan. Otherwise `df` is returned unchanged.
    """
    if not is_broadcastable(df) and is_broadcastable(keys_df):
        return df.join(F.broadcast(keys_df.select(key).distinct()), key, "left_semi")
    return df


def thin_to(df: DataFrame, keys_df: DataFrame, key: str = "record_id") -> DataFrame:
    """Like `prefilter_by_keys`, but fall back to a Bloom filter when both inputs are large."""
    if is_broadcastable(df) or is_broadcastable(keys_df):
        return prefilter_by_keys(df, keys_df, key)
    return split_by_keys(df, keys_df, key)[0]


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str = "record_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match a key in `keys_df` and rows that definitely do not.

    The keys are broadcast as a Bloom filter of bounded size, so `df` is not shuffled and wide rows
    can be kept out of a join with any number of keys. The false positive rate is below 0.1% for one
    million keys and below 10% for ten million.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probed.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def anti_join_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str = "record_id"
) -> DataFrame:
    """Anti join `df` with `keys_df`, shuffling very few of the retained rows."""
    keys = keys_df.select(key)
    if is_broadcastable(keys):
        return df.join(F.broadcast(keys), key, "left_anti")
    candidates, unmatched = split_by_keys(df, keys, key)
    return candidates.join(keys, key, "left_anti").unionByName(unmatched)


def anti_join_after_split(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join one output of `split_by_keys`, using a left join and a null filter.

    Spark would push a native anti join below the split and shuffle the whole table.
    """
    matches = other.select(*keys, F.lit(True).alias("_matched"))
    return (
        df.join(matches, list(keys), "left")
        .filter(F.isnull("_matched"))
        .drop("_matched")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of the DataFrame's sources is within the broadcast threshold."""
    return estimate_source_bytes(df) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys that exceed the slice size, with the salt count for each."""
    n_salts = F.ceil(F.count("*") / get_slice_rows(df)).cast("int")
    salt_counts = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(n_salts.alias("_n_salts"))
    )
    hot_keys = salt_counts.filter(F.col("_n_salts") > 1)
    return hot_keys.orderBy(F.desc("_n_salts"), key).limit(_MAX_HOT_KEYS)
