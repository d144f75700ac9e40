import random
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from logferry.llm.sharding import balanced_shards, shard_documents
from tests.llm.corpora import (
    bag,
    make_documents_df,
    make_edge_case_rows,
    random_sentence,
    make_parquet_df,
)

EDGE_SCHEMA = {"a": pa.int64(), "b": pa.int64()}


def assert_contiguous_slots(rows: list) -> None:
    for shard, n in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(n))


def test_shards_are_balanced_and_colocate_duplicates_that_fit(either):
    texts = [random_sentence("hot", 20)] * 400 + [
        random_sentence(n, 5 + n % 50) for n in range(600)
    ]
    texts += [random_sentence(("group", n), 30) for n in range(20) for _ in range(9)]
    rows = shard_documents(make_documents_df(either, enumerate(texts)), 6).collect()

    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert_contiguous_slots(rows)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 16
        shards_by_text[row.text].add(row.shard)
    max_doc_size = max(map(len, texts)) + 16
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 6) <= max_doc_size
        for shard in range(6)
    )
    assert len(shards_by_text.pop(texts[0])) > 1
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) <= 1


def test_heavily_duplicated_row_is_spread_across_shards(either):
    input_rows = [(7, random_sentence("hot", 20))] * 300 + [(None, None)] * 50
    input_rows += [(100 + n, random_sentence(n, 20)) for n in range(550)]
    rows = shard_documents(make_documents_df(either, input_rows), 10).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(input_rows)
    assert_contiguous_slots(rows)
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len(row.text or "") + 16
    max_doc_size = max(len(text or "") for _, text in input_rows) + 16
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 10) <= max_doc_size
        for shard in range(10)
    )


def test_label_propagation_reduces_edge_cut_within_shard_quotas(spark):
    rng = random.Random(0)
    node_ids = rng.sample(range(10**6), 400)
    edges = [
        (node_ids[n], node_ids[n // 50 * 50 + rng.randrange(50)])
        for n in [*range(400)] * 4
    ]
    edges += [(rng.choice(node_ids), rng.choice(node_ids)) for _ in range(100)] + [
        (node_ids[0], -1)
    ]
    nodes_df = make_parquet_df(
        spark,
        {"node": pa.int64(), "weight": pa.int64()},
        [(node_id, 1) for node_id in node_ids],
    )

    def count_cut_edges(max_rounds: int) -> int:
        assignments_df = balanced_shards(
            nodes_df,
            make_parquet_df(spark, EDGE_SCHEMA, edges),
            4,
            max_rounds,
            slack=0.2,
        )
        shards = dict(assignments_df.select("node", "shard").collect())
        assert len(shards) == 400 and all(
            80 <= n <= 120 for n in Counter(shards.values()).values()
        )
        return sum(shards[a] != shards.get(b) for a, b in edges)

    assert count_cut_edges(max_rounds=4) < 0.7 * count_cut_edges(max_rounds=0)


def test_explicit_links_colocate_distinct_texts(spark):
    docs_df = make_documents_df(
        spark, [(n, random_sentence(n, 10)) for n in range(200)]
    )
    links_df = make_parquet_df(
        spark, EDGE_SCHEMA, [(n, n + 100) for n in range(30)] + [(None, 1), (2, 777)]
    )
    shards = dict(
        shard_documents(docs_df, 4, links_df).select("doc_id", "shard").collect()
    )
    assert all(shards[n] == shards[n + 100] for n in range(30))


def test_assigns_all_edge_case_rows_to_shards(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    sharded_df = shard_documents(docs_df.withColumn("slot", F.lit("stale")), 40)
    assert sharded_df.dtypes == [*docs_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert bag(sharded_df, "doc_id", "text") == Counter(make_edge_case_rows())
    assert_contiguous_slots(sharded_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents_df(spark, []), 3).collect() == []
