"""Deduplicate repeated runs of lines using a suffix array, keeping the first occurrence.

Each line is hashed to an id. A unique line can't be part of a repeat, so only the *spans* between
unique lines are processed further. Of identical spans only the first is indexed, since the others
are duplicates in full. A suffix array over the remaining spans yields every maximal run that has
occurred before.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.frames import with_column_no_pushdown
from logferry.llm.corpus import (
    fingerprint,
    join_decisions,
    select_keyed_texts,
    pack_documents,
)
from logferry.llm.prefix_sums import prefix_sums
from logferry.llm.suffix_array import find_later_repeats, build_suffix_array
from logferry.operators.joins import broadcast_if_small, join_lookup
from logferry.sources.scratch import materialize

_PADDING_CHARS = " \t\r"  # Trimmed from both ends of a line before comparison.


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 100
) -> DataFrame:
    """Find maximal runs of lines that also start at an earlier position in the corpus.

    Returns the `doc_id`, zero-based `first_line`, `n_lines` and `key` of each run that has at least
    `min_lines` lines and `min_chars` characters. Runs that duplicate different locations may overlap.

    Lines are split on line feeds and trimmed before comparison. Earlier means a lower id, or a
    lower line number in the same document. Null ids sort last, texts that share an id are ordered
    by hash, and duplicate rows count as one document. Null and empty texts contain no runs. Other
    columns are ignored, and empty input gives an empty result.
    """

    def meets_min_length(lines: Column) -> Column:
        n_chars = F.aggregate(
            lines, F.lit(0).cast("bigint"), lambda acc, line: acc + line["n_chars"]
        )
        return (F.size(lines) >= min_lines) & (n_chars >= max(min_chars, 1))

    spans = materialize(
        _find_duplicate_line_spans(docs).filter(meets_min_length(F.col("lines"))),
        "stretches",
    )
    distinct_spans = spans.groupBy("content").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("lines").alias("lines"),
    )
    with_offsets = prefix_sums(
        distinct_spans, [], ["place"], sequence=F.size("lines") + 1
    )
    originals = materialize(with_offsets, "originals")

    repeated_spans = originals.filter("copies > 1").select(
        "content", F.col("place").alias("original")
    )
    duplicates = join_lookup(spans, repeated_spans, "content").filter(
        "place != original"
    )
    full_matches = duplicates.select(
        "place.key", "place.first_line", F.size("lines").alias("n_lines")
    )

    symbols = originals.select(
        "sequence", F.posexplode("lines.line_id").alias("offset", "symbol")
    )
    positioned = symbols.selectExpr(
        "sequence", "sequence + offset AS position", "symbol"
    )
    run = F.expr("struct(int(position - sequence) AS offset, int(length) AS n_lines)")
    repeats = find_later_repeats(build_suffix_array(positioned)).groupBy("sequence")
    runs = broadcast_if_small(repeats.agg(F.collect_list(run).alias("runs")))
    long_runs = F.filter(
        "runs",
        lambda r: meets_min_length(F.slice("lines", r["offset"] + 1, r["n_lines"])),
    )
    span_runs = originals.join(runs, "sequence").select("place", F.inline(long_runs))
    partial_matches = span_runs.selectExpr(
        "place.key", "place.first_line + offset AS first_line", "n_lines"
    )
    return full_matches.unionByName(partial_matches).select(
        "key.doc_id", "first_line", "n_lines", "key"
    )


def delete_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the lines in `runs` from each row's `text`, and record them in `deleted_runs`.

    In `deleted_runs`, an overlapping run is clipped to start after the previous one. A fully
    duplicated text becomes empty, and a null stays null. An existing `deleted_runs` column is
    replaced; all other columns are unchanged.
    """
    end = F.col("first_line") + F.col("n_lines")
    by_start = Window.partitionBy("key").orderBy("first_line", "n_lines")
    previous_end = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    start = F.greatest("first_line", previous_end)
    disjoint_runs = runs.select(
        "key", start.alias("first_line"), (end - start).alias("n_lines")
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias(
        "runs"
    )
    deletions = materialize(
        disjoint_runs.filter("n_lines > 0").groupBy("key").agg(sorted_runs), "cuts"
    )
    joined = join_decisions(
        pack_documents(docs.drop("deleted_runs")), deletions, "left"
    )

    original_text = F.col("doc.text").cast("string")
    has_runs = F.isnotnull("runs")
    rows = with_column_no_pushdown(
        joined, "lines", F.when(has_runs, F.split(original_text, "\n"))
    )
    segment_starts = F.array_prepend(
        F.transform("runs", lambda r: r["first_line"] + r["n_lines"]), 0
    )
    segment_ends = F.array_append("runs.first_line", F.size("lines"))
    retained_segments = F.zip_with(
        segment_starts, segment_ends, lambda a, b: F.slice("lines", a + 1, b - a)
    )
    deduped_text = F.when(
        has_runs, F.array_join(F.flatten(retained_segments), "\n")
    ).otherwise(original_text)
    deleted_runs = F.coalesce("runs", F.array()).alias("deleted_runs")
    updated = rows.select(
        F.col("doc").withField("text", deduped_text).alias("doc"), deleted_runs
    )
    return updated.select("doc.*", "deleted_runs")


def _find_duplicate_line_spans(docs: DataFrame) -> DataFrame:
    """Return the `place`, `lines` and `content` of each contiguous span of non-unique lines."""
    exploded = select_keyed_texts(docs).select(
        "key", F.posexplode(F.split("text", "\n")).alias("n", "line")
    )
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(_PADDING_CHARS)))
    hashed = trimmed.select(
        "key",
        "n",
        fingerprint("line").alias("line_id"),
        F.length("line").alias("n_chars"),
    )
    lines = materialize(hashed, "lines")
    # Duplicate rows make their own lines look repeated, which adds work but doesn't affect the result.
    duplicate_ids = lines.groupBy("line_id").count().filter("count > 1").drop("count")
    duplicate_lines = join_lookup(
        lines, materialize(duplicate_ids, "repeated"), "line_id"
    ).distinct()

    span_id = F.col("n") - F.row_number().over(Window.partitionBy("key").orderBy("n"))
    sorted_lines = F.sort_array(F.collect_list(F.struct("n", "line_id", "n_chars")))
    grouped = duplicate_lines.withColumn("stretch", span_id).groupBy("key", "stretch")
    spans = grouped.agg(F.min("n").alias("first_line"), sorted_lines.alias("lines"))
    location = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key", "first_line")
    content_hash = fingerprint("lines.line_id")
    return spans.select(location.alias("place"), "lines", content_hash.alias("content"))
