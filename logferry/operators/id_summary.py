"""A compact probabilistic membership filter for record ids, for handshakes over low-bandwidth links.

Ids are hashed into buckets, and each bucket stores a two-byte fingerprint per id. There are no false
negatives: an id whose fingerprint is absent from its bucket is definitely not in the set. The false
positive rate is about 0.4%. The summary is a regular table of just over two bytes per id, built
with one aggregation and probed with one join, so it does not need to fit on a single machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.frames import total

IDS_PER_BUCKET = 128
_BYTES_PER_BUCKET = (
    20  # Per-bucket overhead: bucket index, bucket count and a length field.
)


def summarize_ids(records: DataFrame) -> DataFrame:
    """Summarize unique `record_id` values as rows of `n_buckets`, `bucket` and `fingerprints`."""
    n_buckets = max(1, math.ceil(records.count() / IDS_PER_BUCKET))
    fingerprints = F.unhex(
        F.array_join(F.sort_array(F.collect_set(_id_fingerprint())), "")
    )
    buckets = records.groupBy(_id_bucket(n_buckets).alias("bucket")).agg(
        fingerprints.alias("fingerprints")
    )
    return buckets.withColumn("n_buckets", F.lit(n_buckets).cast("bigint"))


def compute_summary_size(summary: DataFrame) -> DataFrame:
    """Return a single row with the summary's uncompressed size in `n_bytes`."""
    return summary.agg(
        total(F.octet_length("fingerprints") + _BYTES_PER_BUCKET).alias("n_bytes")
    )


def filter_definitely_absent(records: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the records whose ids are definitely not in the summarized set."""
    n_buckets = summary.agg(F.max("n_buckets")).first()[0] or 1
    might_contain = F.contains(F.col("fingerprints"), F.unhex(_id_fingerprint()))
    probed = records.withColumn("bucket", _id_bucket(n_buckets)).join(
        summary, "bucket", "left"
    )
    return probed.filter(~F.coalesce(might_contain, F.lit(False))).select(
        records.columns
    )


def _id_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("record_id"), F.lit(n_buckets))


def _id_fingerprint() -> Column:
    """Return a four-hex-digit fingerprint of `record_id`, independent of the bucket hash."""
    return F.lpad(F.hex(F.pmod(F.hash("record_id"), F.lit(2**16))), 4, "0")
