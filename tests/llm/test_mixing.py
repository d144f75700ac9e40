import hashlib
from collections import Counter
from itertools import cycle

import pytest

from logferry.llm.mixing import (
    apply_mix,
    assign_weights_round_robin,
    mix_documents,
    plan_mix,
)
from logferry.sources.scratch import materialize
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_edge_case_rows,
    random_sentence,
)


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def allocate_with_caps(sizes: dict, weights: dict) -> dict:
    """Allocate the total word count by weight, redistributing excess until no source is over its cap."""
    targets, remaining = {}, sum(sizes.values())
    while True:
        words_per_weight = remaining / sum(
            weights[source] for source in sizes if source not in targets
        )
        caps = {source: 3 * n for source, n in sizes.items() if source not in targets}
        capped = {
            source: cap
            for source, cap in caps.items()
            if weights[source] * words_per_weight > cap
        }
        if not capped:
            return {
                source: weights[source] * words_per_weight for source in sizes
            } | targets
        targets |= capped
        remaining -= sum(capped.values())


def make_corpus() -> list[tuple]:
    n_docs = {"B": 2, "a": 400, "b": 30, "é": 60, "\U0001f600": 90, "～": 9, None: 70}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    rows = [
        (n, f" {random_sentence(n, 1 + n % 40)}\n", source)
        for n, source in enumerate(sources)
    ]
    return rows + [(5000, "", "blank")]


def test_plan_matches_sequential_reference(either):
    rows, sizes = make_corpus(), Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_with_caps(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    expected = Counter()
    remaining = {source: int(target + 0.5) for source, target in targets.items()}
    shuffled_rows = sorted(
        rows, key=lambda row: hashlib.md5(f"0:{row[0]}".encode()).digest()
    )
    for doc_id, text, source in shuffled_rows * 3:
        n_sampled_words = min(size(text), remaining[source])
        expected[doc_id] += n_sampled_words
        remaining[source] -= n_sampled_words

    docs_df = make_documents_df(either, rows)
    plan_rows = plan_mix(
        docs_df, assign_weights_round_robin(docs_df, [5, 2, 1])
    ).collect()
    assert {row.doc_id: row.taken for row in plan_rows} == dict(expected)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan_rows} == dict(sizes)


def test_mix_meets_source_budgets_exactly_with_edge_case_rows(spark):
    rows = make_corpus() + [
        (*row, source) for row in make_edge_case_rows() for source in ("a", "b")
    ]
    docs_df = make_documents_df(spark, rows)
    plan_df = materialize(
        plan_mix(docs_df, assign_weights_round_robin(docs_df, [5, 2, 1])), "plan"
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes and plan_df.count() == len(rows)

    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += size(row.text)
        assert row.n_chars == len(row.text)
        assert any(
            row.doc_id == doc_id and (text or "").startswith(row.text)
            for doc_id, text, _ in rows
        )
    assert word_counts == Counter(
        {row.source: int(row.target + 0.5) for row in plan_df.collect()}
    )


@pytest.mark.parametrize("settings", [{}, {"share": 0.4, "max_epochs": 2, "seed": 7}])
def test_mix_documents_matches_applying_full_plan(either, settings):
    null_id_rows = [
        (None, random_sentence(n, 1 + n % 9), "nameless") for n in range(40)
    ] * 2
    edge_case_rows = [
        (*row, source) for row in make_edge_case_rows() for source in ("a", "b")
    ]
    docs_df = make_documents_df(either, make_corpus() + null_id_rows + edge_case_rows)
    weights_df = materialize(assign_weights_round_robin(docs_df, [5, 2, 1]), "weights")
    mixed_df = mix_documents(docs_df, weights_df, **settings)
    assert mixed_df.dtypes == docs_df.dtypes
    assert bag(mixed_df) == bag(
        apply_mix(docs_df, plan_mix(docs_df, weights_df, **settings))
    )


def test_heavily_duplicated_row_fills_source_budget(spark):
    rows = [(1, "a b c", "x")] * 1500 + [(n, "d e", "y") for n in range(2, 3002)]
    docs_df = make_documents_df(spark, rows)
    mixed_df = mix_documents(docs_df, assign_weights_round_robin(docs_df, [2, 1]))
    assert bag(mixed_df, "text") == {("a b c",): 2333, ("a",): 1, ("d e",): 1750}


def test_skips_zero_or_missing_weights_and_respects_max_epochs(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")]
    )
    weights_df = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0)], "source string, weight double"
    )
    plan_df = plan_mix(docs_df, weights_df, share=5, max_epochs=2)
    assert bag(plan_df, "doc_id", "taken") == Counter([(1, 6), (2, 0), (3, 0)])


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mix(docs_df, assign_weights_round_robin(docs_df, [1])).collect() == []
    assert (
        mix_documents(docs_df, assign_weights_round_robin(docs_df, [1])).collect() == []
    )
