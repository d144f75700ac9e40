import random
import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logferry.llm import corpus
from logferry.llm.clusters import label_components
from logferry.llm.corpus import join_decisions, select_keyed_texts, repeat_rows
from logferry.llm.prefix_sums import prefix_sums
from logferry.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    split_batches_by_bytes,
    tokenize_whitespace,
)
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_edge_case_rows,
    random_sentence,
    compute_component_min_ids,
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [words[start:end] for start, end in pairwise(tokenized.bounds)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ \t\n\x0b\x1c\xa0É日\x00"), min_size=1))
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("Z", "z")) for t in texts
    ]
    assert (
        decode_words(tokenize_whitespace(pa.array(["cut off", *texts]).slice(1)))
        == expected
    )


def test_tokenize_alphanumeric_ignores_unicode_case_and_punctuation():
    tokenized = tokenize_alphanumeric(
        pa.array(["Don’t—STOP, don't ÉTÉ 日本", None, "?!"])
    )
    assert decode_words(tokenized) == [
        ["don", "t", "stop", "don", "t", "été", "日", "本"],
        [],
        [],
    ]


def test_split_batches_preserves_rows_and_skips_empty_batches():
    batch = pa.record_batch({"text": ["a" * 30, None, "b" * 4, "", "c" * 7, "d"]})
    chunks = list(split_batches_by_bytes([batch, batch.slice(0, 0)], max_bytes=10))
    assert [chunk.num_rows for chunk in chunks] == [1, 4, 1]


def test_prefix_sums_splits_large_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(900).withColumn(
        "kind", F.when(F.col("id") % 9 == 0, F.col("id") % 2)
    )
    sums_df = prefix_sums(df, ["kind"], [F.desc("id")], before="id")
    rows = sums_df.withColumn("task", F.spark_partition_id()).collect()
    for row in rows:
        assert row.before == sum(
            r.id for r in rows if r.kind == row.kind and r.id > row.id
        )
    assert len({row.task for row in rows if row.kind is None}) > 2


def test_finds_connected_components_across_partitions(sliced):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(450, leaf) for leaf in range(300, 600)]
    edges = (
        chain_edges
        + star_edges
        + [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(140)]
    )
    labels = dict(
        label_components(sliced.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = compute_component_min_ids(range(900), edges)
    assert labels.keys() == {node for edge in edges for node in edge}
    assert all(expected[node] == expected[label] for node, label in labels.items())
    assert all(labels[a] == labels[b] for a, b in edges)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_decisions_does_not_shuffle_unmatched_rows(sliced, monkeypatch, how):
    shuffled_dfs = []

    def spy_join_lookup(df, *args):
        shuffled_dfs.append(df)
        return join_lookup(df, *args)

    monkeypatch.setattr(corpus, "join_lookup", spy_join_lookup)
    texts_df = select_keyed_texts(
        make_documents_df(
            sliced,
            [(n, random_sentence(n, 5)) for n in range(300)] + make_edge_case_rows(),
        )
    )
    matched_df = texts_df.filter("key.doc_id IS NULL OR key.doc_id IN (3, 9001, 9004)")
    decisions_df = materialize(
        matched_df.selectExpr("key", "1 AS verdict").distinct(), "decisions"
    )
    assert bag(join_decisions(texts_df, decisions_df, how)) == bag(
        texts_df.join(decisions_df, "key", how)
    )
    assert list(map(bag, shuffled_dfs)) == [bag(matched_df)]


def test_repeat_rows_spreads_large_repeat_counts_across_partitions(spark):
    repeat_counts = [0, 1, 3, 1024, 1025, 2048, 50_000]
    df = spark.createDataFrame([(None,), *zip(repeat_counts)], "times bigint")
    copies = (
        repeat_rows(df, F.col("times"))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:2] for row in copies) == [
        (n, copy_index) for n in repeat_counts for copy_index in range(n)
    ]
    assert len({row.task for row in copies if row.times == repeat_counts[-1]}) > 4
