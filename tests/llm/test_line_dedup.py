import os
import random
from collections import Counter
from itertools import pairwise

from logferry.llm.line_dedup import delete_runs, find_repeated_runs
from logferry.llm.queries import deduplicated_lines
from logferry.llm.suffix_array import build_suffix_array
from logferry.sources.scratch import materialize
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_edge_case_rows,
    random_sentence,
)


def common_prefix_length(a: list, b: list) -> int:
    return len(os.path.commonprefix([a, b]))


def brute_force(
    rows: list[tuple], min_lines: int, min_chars: int
) -> tuple[Counter, Counter]:
    """Return maximal runs that repeat earlier lines, and deduplicated texts, by comparing all suffixes."""
    runs = Counter()
    texts = Counter()
    seen_suffixes = []
    for doc_id, text in sorted(rows):
        raw_lines, deleted_indices, end = text.split("\n"), set(), 0
        lines = [line.strip(" \t\r") for line in raw_lines]
        for start in range(len(lines)):
            n = max(
                (
                    common_prefix_length(lines[start:], suffix)
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            seen_suffixes.append(lines[start:])
            meets_min_length = (
                n >= min_lines and len("".join(lines[start : start + n])) >= min_chars
            )
            if meets_min_length and start + n > end:
                runs[doc_id, start, n] = 1
                deleted_indices.update(range(start, start + n))
            end = max(end, start + n)
        texts[
            doc_id,
            "\n".join(
                line for i, line in enumerate(raw_lines) if i not in deleted_indices
            ),
        ] = 1
    return runs, texts


def test_runs_and_texts_match_brute_force(either):
    rng = random.Random(0)
    line_pool = ["alpha", "beta beta", " alpha\r", "", "gamma gamma gamma"]
    texts = [
        [rng.choice(line_pool) for _ in range(rng.randrange(1, 25))] for _ in range(25)
    ]
    long_run = [f"line {n}" for n in range(14)]
    texts += [
        long_run,
        long_run,
        ["new", *long_run[2:11], "newer"],
        long_run[:6] + long_run[7:],
        ["echo"] * 12,
    ]
    rows = list(zip(rng.sample(range(99), len(texts)), map("\n".join, texts)))

    docs_df = make_documents_df(either, rows)
    runs_df = materialize(
        find_repeated_runs(docs_df, min_lines=2, min_chars=20), "runs"
    )
    expected_runs, expected_texts = brute_force(rows, 2, 20)
    assert bag(runs_df, "doc_id", "first_line", "n_lines") == expected_runs
    assert bag(delete_runs(docs_df, runs_df), "doc_id", "text") == expected_texts


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    words = ["mississippi", "missouri", "sip", "abababababab", "bababa", "ippi"]
    suffixes = {
        20 * n + i: word[i:] for n, word in enumerate(words) for i in range(len(word))
    }
    rows = [
        (position // 20, position, suffix[0]) for position, suffix in suffixes.items()
    ]
    symbols_df = spark.createDataFrame(
        rows, "sequence long, position long, symbol string"
    )
    suffix_array = (
        build_suffix_array(materialize(symbols_df, "symbols")).orderBy("rank").collect()
    )

    ranked_suffixes = [suffixes[row.position] for row in suffix_array]
    assert [row.rank for row in suffix_array] == list(range(len(rows)))
    assert ranked_suffixes == sorted(suffixes.values())
    assert [row.lcp for row in suffix_array] == [
        common_prefix_length(a, b) for a, b in pairwise(["", *ranked_suffixes])
    ]


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    passage = random_sentence("passage", 60)
    many_lines = "\n".join(f"line {n}" for n in range(30_000))
    first_row = (2, f"Thanks.\n{passage}")
    rows = [
        first_row,
        first_row,
        (3, f"{many_lines}\n{passage}\nThanks."),
        (None, passage),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)

    deduped_df = delete_runs(docs_df, find_repeated_runs(docs_df))
    assert deduped_df.columns == [*docs_df.columns, "deleted_runs"]
    expected = [
        first_row,
        first_row,
        (3, f"{many_lines}\nThanks."),
        (None, ""),
        *make_edge_case_rows(),
    ]
    assert bag(deduped_df, "doc_id", "text") == Counter(expected)


def test_query_removes_duplicate_lines_regardless_of_length_or_frequency(
    either, tmp_path
):
    footer = "All rights reserved."
    rows = [(n, f"body {n}\n{footer}") for n in range(40)]
    rows += [(40, "x\none\n\ntwo"), (41, "three\n\nfour\nx"), (42, "y\nfive\ny")]
    rows += [(43, "a\nb\nc"), (44, "c\nb\na\nsix")]
    make_documents_df(either, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = [
        (0, f"body 0\n{footer}", 0),
        *((n, f"body {n}", 1) for n in range(1, 40)),
    ]
    expected += [(40, "x\none\n\ntwo", 0), (41, "three\n\nfour", 1), (42, "y\nfive", 1)]
    expected += [(43, "a\nb\nc", 0), (44, "six", 3)]
    deduped_df = deduplicated_lines(either, str(tmp_path))
    assert bag(deduped_df, "doc_id", "text", "n_deleted_lines") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert delete_runs(docs_df, find_repeated_runs(docs_df)).collect() == []
