"""Tests for the corpus queries, run against the sample tables."""

import os
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from logferry.llm import queries
from logferry.llm.definitions import SOURCE_MIX_SQL, TEXT_NEAR_DUPLICATES_SQL
from tests.comparing import assert_same_rows
from tests.llm.test_token_counts import get_tokenizer_path


def read_texts_by_id(folder: str) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.text_near_duplicates, TEXT_NEAR_DUPLICATES_SQL),
        (queries.source_mix, SOURCE_MIX_SQL),
    ],
    ids=["near_duplicates", "mix"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    folder = f"{data_dir}/sf0.1"
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert_same_rows(
        query(spark, folder).toArrow(), connection.sql(sql).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("query", "column", "holdout"),
    [
        (queries.quality_scores, "quality", (3, 1)),
        (queries.toxicity_scores, "toxic", (5, 0)),
    ],
)
def test_predicts_held_out_labels(spark, data_dir, query, column, holdout):
    folder, (n_folds, fold) = f"{data_dir}/sf0.1", holdout
    scores = {row.doc_id: row for row in query(spark, folder).collect()}
    assert scores.keys() == read_texts_by_id(folder).keys()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)

    label_rows = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    labelled_scores = [(row[column], scores[row["doc_id"]]) for row in label_rows]
    confusion_matrix = Counter(
        (label, row.predicted) for label, row in labelled_scores if row.held_out
    )
    assert (
        confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    )


def test_shards_are_balanced_with_correct_text_metadata(spark, data_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_texts_by_id(f"{data_dir}/sf0.1").items()
    }
    rows = queries.document_shards(spark, f"{data_dir}/sf0.1").collect()
    shard_sizes = Counter()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
        )
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max_doc_size
        for shard in range(40)
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_token_counts_match_reference_tokenizer(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tokenizer_path = get_tokenizer_path(queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: len(tokenizer.encode(text))
        for doc_id, text in read_texts_by_id(folder).items()
    }
    rows = queries.document_token_counts(
        spark, folder, os.path.dirname(tokenizer_path)
    ).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == expected
    assert all(row.over_limit == (row.n_tokens > 1024) for row in rows)
