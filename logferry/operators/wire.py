"""Serialize rows to and from JSON bodies. Each body is sent, and accepted or rejected, as a unit."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.frames import repartition_if_small, union_all, with_column_no_pushdown
from logferry.functions import wire
from logferry.functions.ids import is_set
from logferry.operators.joins import (
    anti_join_after_split,
    is_broadcastable,
    join_derived,
    prefilter_by_keys,
    split_by_keys,
)
from logferry.operators.ordered import OrderedGroups, position
from logferry.schema import Field
from logferry.sources.scratch import materialize

ACCEPTED = "accepted"
INVALID = "invalid"  # Not a single, strictly valid JSON array or object.
FAILED = "failed"  # Valid JSON, but an element or value doesn't match the schema.

# Unique key of a delivery. `batch_id` alone isn't unique, since senders assign ids independently.
DELIVERY_KEY = ("batch_id", "body_hash")

_NUMBERING_BUCKETS = 1024


def encode_batches(
    rows: DataFrame,
    batch_key: Sequence[str],
    fields: Sequence[Field],
    manifest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per batch, with `n_records` and a JSON array `body` ordered by `pos`.

    Rows with a null `pos` are omitted from the body, but their batch is still emitted. The columns
    named in `manifest` are collected alongside the body for all rows, so one stored table records
    both what was sent and the resulting sender-side changes, without having to decode the body.
    """
    entry = F.struct("pos", wire.to_wire_object(fields).alias("json"))
    entries = F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), entry)))
    aggregates = [
        F.count("pos").cast("int").alias("n_records"),
        F.concat(F.lit("["), F.array_join(entries["json"], ","), F.lit("]")).alias(
            "body"
        ),
    ]
    if manifest:
        aggregates.append(
            F.sort_array(F.collect_list(F.struct(*manifest))).alias("manifest")
        )
    return rows.groupBy(*batch_key).agg(*aggregates)


def explode_manifests(bodies: DataFrame) -> DataFrame:
    """Return one row per manifest entry of the encoded batches, with its batch's columns."""
    batch_columns = bodies.drop("n_records", "body", "manifest").columns
    return bodies.select(*batch_columns, F.inline("manifest"))


def with_body_hash(batches: DataFrame) -> DataFrame:
    return batches.withColumn("body_hash", F.coalesce(F.md5("body"), F.lit("")))


def deduplicate_batches(
    batches: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Add `body_hash` and deduplicate deliveries, also dropping any already in `existing`.

    For large inputs, duplicates are found by hash first so that unique bodies aren't shuffled.
    """
    batches = with_body_hash(batches)

    def deduplicate(rows: DataFrame) -> DataFrame:
        if existing is not None:
            rows = anti_join_after_split(
                rows, prefilter_by_keys(existing, batches, "batch_id"), DELIVERY_KEY
            )
        return rows.dropDuplicates(list(DELIVERY_KEY))

    if is_broadcastable(batches):
        return deduplicate(batches)
    delivery_keys = union_all(
        rows.select(*DELIVERY_KEY) for rows in (batches, existing) if rows is not None
    )
    duplicate_keys = materialize(
        delivery_keys.groupBy(*DELIVERY_KEY).count().filter("count > 1"), "repeats"
    )
    if duplicate_keys.isEmpty():
        return batches
    possible_duplicates, unique = split_by_keys(batches, duplicate_keys, "body_hash")
    return unique.unionByName(deduplicate(possible_duplicates)).select(batches.columns)


def validate_batches(
    batches: DataFrame, fields: Sequence[Field], deduplicate: bool = False
) -> DataFrame:
    """Validate each batch's `body` against the schema defined by `fields`.

    Adds `body_hash`, `verdict`, `n_elements`, the typed `elements` of accepted bodies and all
    `faults` of rejected ones. Only rejected batches keep their `body`. `deduplicate` shuffles the
    bodies, so if only a narrow result is needed, it is cheaper to deduplicate that result instead.
    """
    batches = with_body_hash(batches)
    rows = repartition_if_small(
        batches.dropDuplicates(list(DELIVERY_KEY)) if deduplicate else batches
    )
    for name, value in _build_decoding_columns(tuple(fields)).items():
        rows = with_column_no_pushdown(rows, name, value)
    is_accepted = F.size("faults") == 0
    is_json = F.col("_texts").isNotNull()
    result_columns = {
        "verdict": F.when(is_accepted, ACCEPTED)
        .when(is_json, FAILED)
        .otherwise(INVALID),
        "n_elements": F.when(is_json, F.size("_texts")).otherwise(0),
        "elements": F.when(is_accepted, F.col("_values")).otherwise(F.array()),
        "body": F.when(~is_accepted, F.col("body")),
    }
    return rows.withColumns(result_columns).drop("_texts", "_values")


@cache
def _build_decoding_columns(fields: tuple[Field, ...]) -> dict[str, Column]:
    """Build the decoding columns in dependency order.

    Cached because the expressions are large and streaming jobs need them repeatedly.
    """
    raw_elements = F.col("_texts")
    values = F.col("_values")
    errors = F.transform(
        raw_elements, lambda raw, i: wire.validate_element(raw, values[i], i, fields)
    )
    return {
        "_texts": wire.parse_raw_elements(F.col("body"), fields),
        "_values": F.transform(raw_elements, lambda raw: wire.cast_fields(raw, fields)),
        "faults": F.coalesce(
            F.flatten(errors),
            F.array(wire.build_validation_error(F.lit(-1), wire.INVALID_JSON)),
        ),
    }


def drop_content_columns(validated: DataFrame) -> DataFrame:
    """Drop bodies, primary keys and payloads from validated deliveries, for count-only jobs."""
    pruned_elements = F.transform(
        "elements", lambda record: record.dropFields("primary_key", "payload")
    )
    return validated.withColumn("elements", pruned_elements).drop("body")


def explode_elements(
    validated: DataFrame, batch_key: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Explode accepted bodies into one row per element: `batch_key`, `pos` and the fields as sent."""
    exploded = validated.select(
        *batch_key, F.posexplode("elements").alias("pos", "element")
    )
    return exploded.select(*batch_key, "pos", "element.*")


def drop_nil_ids(elements: DataFrame) -> DataFrame:
    """Drop elements whose `record_id` is not set."""
    return elements.filter(is_set("record_id"))


def get_valid_elements(validated: DataFrame) -> DataFrame:
    """Return the elements of accepted bodies whose `record_id` is set."""
    return drop_nil_ids(explode_elements(validated, DELIVERY_KEY))


def get_rejected_batches(validated: DataFrame) -> DataFrame:
    """Return rejected batches with their original body, `faults` and the first error as `reason`."""
    rejected = validated.filter(F.col("verdict") != ACCEPTED).drop("elements")
    return rejected.withColumn(
        "reason", wire.format_validation_error(F.col("faults")[0])
    )


def assign_batch_ids(
    rows: DataFrame, order: Sequence[str], last_batch_id: int
) -> DataFrame:
    """Add a `batch_id` greater than `last_batch_id` for each distinct `company_id` and `order`.

    A company's later batches get higher ids. Companies are hashed into buckets that are numbered in
    parallel, which avoids a global sort but may leave gaps in the ids.
    """
    batch_key = ["company_id", *order]
    bucket = F.pmod(F.xxhash64("company_id"), F.lit(_NUMBERING_BUCKETS))
    batches = rows.select(*batch_key).distinct().withColumn("lane", bucket)
    ranked = OrderedGroups.of(batches, ["lane"], [*order, "company_id"]).scan(
        turn=position()
    )
    batch_id = F.col("turn") * _NUMBERING_BUCKETS + F.col("lane") + (last_batch_id + 1)
    return join_derived(
        rows, ranked.select(*batch_key, batch_id.alias("batch_id")), batch_key
    )
