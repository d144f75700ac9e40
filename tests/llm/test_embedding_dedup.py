import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from logferry.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpora import bag, compute_component_min_ids, make_parquet_df

SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "node": pa.string(),
}


def brute_force(rows: list[tuple], threshold: float) -> Counter:
    def cosine_similarity(x: list | None, y: list | None) -> float:
        if (
            not x
            or not y
            or len(x) != len(y)
            or None in x + y
            or not np.isfinite(x + y).all()
        ):
            return 0
        return np.dot(x, y) / (math.sqrt(np.dot(x, x) * np.dot(y, y)) or 1)

    ids = [row[0] for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if cosine_similarity(rows[a][1], rows[b][1]) >= threshold
    ]
    degrees = Counter(row for edge in edges for row in edge)
    component_ids = compute_component_min_ids(ids, edges)
    return Counter(
        (id_, degrees[i], component_ids[i], id_ == component_ids[i])
        for i, id_ in enumerate(ids)
    )


def test_matches_brute_force_on_clusters_chains_and_invalid_vectors(either):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, 16)) * np.geomspace(4, 0.5, 16)
    vectors = (
        centroids[rng.integers(25, size=220)] + rng.normal(0, 0.45, (220, 16))
    ).tolist()
    vectors += [vectors[0]] * 110
    vectors += [[math.cos(n / 4), math.sin(n / 4)] for n in range(9)]
    rows = list(zip(rng.permutation(1000).tolist(), vectors))
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [math.nan] * 16,
        [-math.inf, 1.0],
        [None, 1.0],
    ]
    rows += [(2000 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [rows[5], (None, vectors[7]), (None, [1.0]), (rows[9][0], [0.5, 0.5, 3.0])]

    result_df = find_near_duplicate_vectors(
        make_parquet_df(either, SCHEMA, rows), block_values=16 * 20
    )
    assert bag(result_df) == brute_force(rows, 0.95)


def test_threshold_is_exact_at_any_magnitude(spark):
    vector_at_threshold = [19.0, 5.0, 3.0, 2.0, 1.0]
    rows = [
        (1, [2.0**600, 0.0, 0.0, 0.0, 0.0]),
        (2, [value * 2.0**-600 for value in vector_at_threshold]),
        (3, [19.0, -5.0, -3.0, -2.0, -1.000000001]),
    ]
    result_df = find_near_duplicate_vectors(make_parquet_df(spark, SCHEMA, rows))
    assert bag(result_df) == Counter(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    vectors = 1 + np.random.default_rng(1).normal(0, 0.01, (1300, 8))
    result_df = find_near_duplicate_vectors(
        make_parquet_df(spark, SCHEMA, enumerate(vectors.tolist()))
    )
    assert bag(result_df, "n_links", "component_id") == {(1299, 0): 1300}


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_parquet_df(spark, SCHEMA, [])).collect() == []
    )
