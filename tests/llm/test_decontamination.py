import re
from collections import Counter
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from logferry.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from logferry.llm.tiling import HashedTokens, greedy_tiles
from tests.llm.corpora import (
    bag,
    make_benchmark_df,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_words,
    random_sentence,
)


def brute_force_tiling(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    """Compute greedy string tiling by trying every pair of start positions."""
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, j: int) -> int:
        n = 0
        while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]:
            n += 1
        return n

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i, j in product(range(len(item)), range(len(doc)))
        )
        i, j, n = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if n < min_match:
            return tiles
        tiles.append((i, j, n))
        item[i : i + n], doc[j : j + n] = ["marked here"] * n, ["marked there"] * n


SHORT_TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=30)


@settings(deadline=None, max_examples=300)
@given(SHORT_TOKEN_LISTS, SHORT_TOKEN_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, doc, min_match):
    tiles = greedy_tiles(
        *(HashedTokens(np.array(x, np.uint64)) for x in (item, doc)), min_match
    )
    assert tiles == brute_force_tiling(item, doc, min_match)


def test_leaks_match_brute_force_with_templates_and_reordering(either):
    template = random_sentence("template", 8)
    items = [
        (n, f"{template} {random_sentence(('item', n), 4 + 3 * n)}") for n in range(12)
    ]
    item_words = [text.split() for _, text in items]
    chunks = [" ".join(item_words[9][n : n + 5]) for n in range(0, 39, 5)]
    texts = [
        f"{random_sentence(0, 20)} {items[7][1].upper().replace(' ', ', ')}! {random_sentence(1, 20)}",
        " filler ".join(reversed(chunks)),
        " ".join(item_words[10][8:20] * 5),
        " ".join(reversed(item_words[11])),
        template,
        *(apply_random_edits(item_words[8], n, n) for n in range(14)),
        *(" ".join(item_words[4][-n:]) for n in (11, 12)),
    ]
    expected = Counter()
    for (doc_id, text), (item_id, item) in product(enumerate(texts), items):
        tiles = brute_force_tiling(item.split(), re.findall(r"\w+", text.lower()), 4)
        if (coverage := sum(n for _, _, n in tiles) / len(item.split())) >= 0.5:
            expected[doc_id, item_id, coverage] = 1

    leaks_df = find_leaks(
        make_documents_df(either, enumerate(texts)), make_benchmark_df(either, items)
    )
    assert bag(leaks_df, "doc_id", "item_id", "coverage") == expected
    assert {(0, 7, 1.0), (1, 9, 1.0), (20, 4, 0.5)} <= expected.keys()


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_sentence("item", 20)
    repetitive_text = "om " * 30
    benchmark_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, repetitive_text), (2, None), (3, ""), (4, "end")],
    )
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, f"{random_sentence(2, 50_000)} {item}"),
        (2, repetitive_text * 2000),
    ]
    docs_df = make_documents_df(spark, contaminated_rows + make_edge_case_rows())

    report_df = contamination_report(docs_df, find_leaks(docs_df, benchmark_df))
    expected_clean = [
        (doc_id, False, 0, 0.0, None) for doc_id, _ in make_edge_case_rows()
    ]
    expected_contaminated = [
        (doc_id, True, 1, 1.0, None if doc_id == 2 else 1)
        for doc_id, _ in contaminated_rows
    ]
    assert bag(report_df.drop("tiles")) == Counter(
        expected_clean + expected_contaminated
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and bag(
        clean_df, "doc_id", "text"
    ) == Counter(make_edge_case_rows())


def test_matches_do_not_cross_document_boundaries(spark):
    words = random_words("item", 6)
    halves_df = make_documents_df(
        spark, [(1, " ".join(words[:3])), (2, " ".join(words[3:]))]
    )
    docs_df = halves_df.orderBy("doc_id").coalesce(1)
    assert (
        find_leaks(docs_df, make_benchmark_df(spark, [(1, " ".join(words))])).collect()
        == []
    )


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    rows = [(1, random_sentence(1, 20))]
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
