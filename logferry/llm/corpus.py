"""Document keys, and helpers for joining per-document decisions back to the input rows.

A document is a row with an integer `doc_id` and a `text`. Both may be null or non-unique, so
decisions are made per *key*: the id together with a hash of the text. Rows that share a key are
*duplicate rows*. Other columns are passed through, packed in a struct so that their names cannot
collide with intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.frames import first_per_key, repartition_if_small
from logferry.operators.joins import is_broadcastable, join_lookup, split_by_keys
from logferry.sources.scratch import materialize

KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"

_COPIES_PER_CHUNK = 1024
_MAX_FILTER_KEYS = (
    2**25
)  # Above this, the Bloom filter's false positive rate would reach 50%.


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    return F.col("text").cast("string").alias("text")


def doc_key() -> Column:
    """Return the document's join key. Unlike bare columns, struct fields are compared null-safely."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("key")


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible among trillions of values."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `key` and `text`, repartitioning if needed to parallelize expensive text processing."""
    return repartition_if_small(docs.select(doc_key(), text()), "key")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `key`, with all its columns packed into the struct `doc`."""
    return docs.select(doc_key(), F.struct("*").alias("doc"))


def join_decisions(
    rows: DataFrame, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join document rows on `key` to materialized decisions that cover a subset of them.

    If the decisions are too large to broadcast, a Bloom filter of bounded size keeps unmatched
    texts out of the shuffle. The join strategy does not affect the result.
    """
    if is_broadcastable(decisions) or decisions.count() > _MAX_FILTER_KEYS:
        return join_lookup(rows, decisions, "key", how)
    candidates, unmatched = split_by_keys(rows, decisions, "key")
    joined = join_lookup(candidates, decisions, "key", how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def join_and_deduplicate(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join packed rows to materialized decisions, keeping one row per matched `key`.

    A decision's `copies` column is the row count for its key, so only duplicate rows are ranked.
    """
    duplicates = decisions.filter(F.col("copies") > 1)
    unique = join_decisions(rows, decisions.filter(F.col("copies") == 1))
    return (
        unique
        if duplicates.isEmpty()
        else unique.unionByName(_join_first_per_key(rows, duplicates))
    )


def deduplicate_by_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group, plus all ungrouped documents.

    `members` has the `key` and `group` of each grouped row. Null ids sort last, and ties are broken
    by hash. Only the group members are joined against the documents.
    """
    key_counts = members.groupBy("key", "group").agg(F.count("*").alias("copies"))
    keys = materialize(key_counts, "members")
    first = F.min(F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key", "copies"))
    first_per_group = (
        keys.groupBy("group")
        .agg(first.alias("first"))
        .select("first.key", "first.copies")
    )
    canonical = materialize(first_per_group, "staying")
    retained = exclude_documents(
        docs, keys.join(canonical.filter("copies = 1"), "key", "left_anti")
    )
    duplicates = canonical.filter("copies > 1")
    if duplicates.isEmpty():
        return retained
    return retained.union(
        _join_first_per_key(pack_documents(docs), duplicates).select("doc.*")
    )


def repeat_rows(rows: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row `n_copies` times, adding a zero-based `copy` index.

    To avoid skew, rows with many copies are first split into chunks and repartitioned, so that no
    single task generates all of a row's copies. Other rows aren't shuffled.
    """
    chunk_size = _COPIES_PER_CHUNK
    chunk_start = F.col("copy")
    single_chunk = rows.filter(n_copies.between(1, chunk_size)).withColumn(
        "copy", F.lit(0)
    )
    chunk_starts = F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(chunk_size)))
    multi_chunk = rows.filter(n_copies > chunk_size).withColumn("copy", chunk_starts)
    # Without an explicit partition count, Spark would coalesce the chunks, which are still tiny here.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(n_partitions, chunk_start, n_copies)
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + chunk_size, n_copies) - 1
    )
    return chunks.withColumn("copy", F.explode(copy_indices))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents, unmodified, whose key is not in the `key` column of `excluded`."""
    keys = materialize(excluded.select("key").distinct(), "unwanted")
    return join_decisions(pack_documents(docs), keys, "left_anti").select("doc.*")


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping nulls, non-binary values and conflicting labels."""
    typed = labels.select(doc_id(), F.col(column).cast("int").alias("given"))
    valid = typed.filter(F.isnotnull("doc_id") & F.col("given").isin(0, 1))
    min_max = valid.groupBy("doc_id").agg(
        F.min("given").alias("label"), F.max("given").alias("top")
    )
    return min_max.filter(F.col("label") == F.col("top")).drop("top")


def _join_first_per_key(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    by_content = [F.xxhash64(F.col("doc").cast("string"))]
    return first_per_key(join_decisions(rows, decisions), ["key"], by_content)
