"""Readers for dumps of a sender's change table, whose columns are named by wire-format keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from logferry.frames import with_column_no_pushdown
from logferry.functions import wire
from logferry.schema import RECORD_FIELDS

NO_RECORD_ID = "no_record_id"
UNREADABLE = "unreadable"


def scan_change_log(
    spark: SparkSession,
    file_format: str,
    path: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JSON Lines, CSV, Parquet or ORC dump as typed change records, without schema inference.

    Every input line produces a row. Invalid rows have a `reason` and keep their raw text in `line`.
    """
    reader = spark.read.options(**(options or {}))
    if file_format == "json":
        raw_df = _read_json_lines(reader, path)
    else:
        raw_df = _read_tabular_rows(reader, file_format, path)

    raw_fields = F.col("texts")
    typed_fields = F.col("values")
    first_error = F.get(
        wire.validate_element(raw_fields, typed_fields, F.lit(0), RECORD_FIELDS), 0
    )
    reason = F.coalesce(
        F.when(raw_fields.isNull(), UNREADABLE),
        F.concat(F.col("fault.field"), F.lit(": "), F.col("fault.reason")),
        F.when(typed_fields["record_id"].isNull(), NO_RECORD_ID),
    )
    typed_df = with_column_no_pushdown(
        raw_df, "values", wire.cast_fields(raw_fields, RECORD_FIELDS)
    )
    return with_column_no_pushdown(typed_df, "fault", first_error).select(
        "values.*",
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
    )


def _read_json_lines(reader: DataFrameReader, path: str) -> DataFrame:
    line = F.col("line")
    raw_fields = F.when(
        wire.first_non_whitespace_char(line) == "{",
        F.get(wire.parse_raw_elements(line, RECORD_FIELDS), 0),
    )
    return with_column_no_pushdown(
        reader.format("text").load(path).toDF("line"), "texts", raw_fields
    )


def _read_tabular_rows(
    reader: DataFrameReader, file_format: str, path: str
) -> DataFrame:
    is_typed = file_format != "csv"
    column_defs = [
        f"{f.keys[0]} {f.sql_type if is_typed else 'string'}" for f in RECORD_FIELDS
    ]
    reader = reader.schema(", ".join([*column_defs, "line string"]))
    df = (
        reader.option("columnNameOfCorruptRecord", "line")
        .format(file_format)
        .load(path)
    )

    def to_wire_string(key: str, kind: str) -> Column:
        value = F.col(key).cast("string")
        return F.replace(value, F.lit(" "), F.lit("T")) if kind == "time" else value

    raw_fields = F.struct(
        *(to_wire_string(f.keys[0], f.kind).alias(f.name) for f in RECORD_FIELDS)
    )
    return df.select(
        F.when(F.col("line").isNull(), raw_fields).alias("texts"),
        F.coalesce("line", F.to_json(raw_fields)).alias("line"),
    )
