from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from logferry.llm import near_dedup, sketches
from logferry.llm.near_dedup import drop_near_duplicates, near_duplicates
from logferry.llm.sketches import SimilarityConfig
from tests.llm.corpora import (
    bag,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_words,
    random_sentence,
    compute_component_min_ids,
)


def get_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], width: int) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    min_ids = compute_component_min_ids(ids, edges)
    return Counter(
        (id_, len(s), min_id, id_ == min_id)
        for id_, s, min_id in zip(ids, shingle_sets, min_ids)
    )


def make_adversarial_corpus() -> list[tuple]:
    """Return near-threshold clusters, chains, variants of an absent template, and boilerplate."""
    texts = [random_sentence("copied", 40)] * 90
    texts += [
        apply_random_edits(random_words("near", 160), n, n % 8) for n in range(50)
    ]
    texts += [
        apply_random_edits(random_words("template", 100), n, 2 + n % 2)
        for n in range(40)
    ]
    texts += [
        " ".join(random_words("sliding", 900)[n : n + 300]) for n in range(0, 600, 30)
    ]
    texts += [
        f"{random_sentence('footer', 70)} {random_sentence(n, 3 + n)}"
        for n in range(40)
    ]
    texts += [random_sentence("edge", n) for n in (403, 503, 630)] + [
        "a B",
        "A  b",
        "a b c",
        "É",
        "é",
    ]
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return [*zip(ids, texts), *make_edge_case_rows(), (None, texts[0])]


def test_clusters_match_brute_force(either):
    rows = make_adversarial_corpus()
    assert bag(
        near_duplicates(make_documents_df(either, rows), SimilarityConfig(4))
    ) == brute_force(rows, 4)


def test_boilerplate_requires_only_pivot_comparisons(spark, monkeypatch):
    original_compare = near_dedup._compare
    member_counts = []

    def spy_compare(members_df, shingle_sets, config):
        member_counts.append(members_df.count())
        return original_compare(members_df, shingle_sets, config)

    monkeypatch.setattr(near_dedup, "_compare", spy_compare)
    rows = [
        (
            n,
            f"{random_sentence('footer', 200)} own{n} {random_sentence(n, 15 + n % 80)}",
        )
        for n in range(400)
    ]
    assert bag(near_duplicates(make_documents_df(spark, rows))) == brute_force(rows, 5)
    assert len(member_counts) == 1 and member_counts[0] < 10 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_schema(either):
    words = random_words("original", 200)
    near_dupes = [
        (5, apply_random_edits(words, 1, 1)),
        (3, apply_random_edits(words, 2, 1)),
        (None, " ".join(words)),
    ]
    exact_dupes = [(n, random_sentence("equal", 20)) for n in range(10, 60)]
    docs_df = make_documents_df(
        either,
        [
            *near_dupes,
            near_dupes[1],
            *exact_dupes,
            *make_edge_case_rows(),
            *make_edge_case_rows()[:2],
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert bag(deduped_df, "doc_id", "text") == Counter(
        {near_dupes[1], exact_dupes[0], *make_edge_case_rows()}
    )


def test_merged_sketch_matches_sketch_of_union():
    rng, k = np.random.default_rng(0), 16
    for _ in range(200):
        a, b = (np.unique(rng.integers(-40, 40, rng.integers(1, 50))) for _ in range(2))
        union_sketch = np.union1d(a, b)[:k]
        padded_sketch = np.pad(b[:k], (0, k - len(b[:k])), "edge")[None]
        actual = [
            counts.item()
            for counts in sketches._compute_sketch_overlaps(a[:k], padded_sketch)
        ]
        assert actual == [len(set(union_sketch) & set(a) & set(b)), len(union_sketch)]


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents_df(spark, [])).collect() == []
