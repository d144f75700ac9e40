"""Synthetic test corpora. All text is made up, including the toxic words."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logferry.sources.scratch import materialize

# Column names that collide with the operators' temporary columns or need quoting.
COLLIDING_COLUMNS = (
    "key",
    "doc",
    "node",
    "size",
    "n",
    "count",
    "copies",
    "score",
    "lines",
    "_salt",
    "a.b",
)
TOXIC_WORDS = ("grobnik", "snarfling", "dweezle", "plonkard")


def random_words(seed: object, n_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_sentence(seed: object, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def apply_random_edits(words: Sequence[str], seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"x{rng.randrange(10**6)}"
    return " ".join(edited_words)


def make_toxic_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    words = random_words(seed, n_words, 400)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank and very long texts, a duplicate, and one id with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (None, None),
        (None, random_sentence("no id", 30)),
        (9004, random_sentence("repeated", 30)),
        (9004, random_sentence("repeated", 30)),
        (9005, random_sentence("one of two", 30)),
        (9005, random_sentence("the other", 30)),
        (9006, random_sentence("huge", 60_000)),
        (-7, "Größe ÄÖÜ 日本語 \U0001f600 \x00 end"),
    ]


def make_parquet_df(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame backed by multiple Parquet files."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return materialize(spark.createDataFrame(table).repartition(3), "given")


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding `n_chars` and colliding columns."""
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    extra_schema = {"n_chars": pa.int64()} | dict.fromkeys(
        COLLIDING_COLUMNS, pa.string()
    )
    full_rows = [
        (*row, None)[:3] + (row[1] and len(row[1]) or None, *COLLIDING_COLUMNS)
        for row in rows
    ]
    return make_parquet_df(spark, schema | extra_schema, full_rows)


def make_labels_df(
    spark: SparkSession, column: str, rows: Iterable[tuple]
) -> DataFrame:
    return make_parquet_df(spark, {"doc_id": pa.int64(), column: pa.int32()}, rows)


def make_benchmark_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_parquet_df(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def bag(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def compute_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
