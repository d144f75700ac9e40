import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from logferry.llm.token_counts import count_tokens
from tests.llm.corpora import bag, make_documents_df, make_edge_case_rows

TEXT_FRAGMENTS = [
    *(
        "the",
        "The",
        "don",
        "'t",
        "'ll",
        "'",
        "12345",
        "é",
        "é",
        "日本語",
        "\U0001f600",
        "!?",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        "　",
        "\x85",
        "<|endoftext|>",
        "<|end",
    ),
]


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_counts(rows: list[tuple], tokenizer_path: str) -> Counter:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return Counter(
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_counts_match_full_text_encoding(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=n))
        for n in [*range(60)] * 8 + [400, 3000] * 20
    ]
    # These texts have long runs without a boundary, which forces the chunk overlap to grow.
    texts += [
        "a" * 3000,
        f"x{' ' * 999}y " * 3,
        f"{texts[-1]}{'=' * 700}{texts[-2]}",
        "'s" * 500,
    ]
    rows = list(enumerate(texts))
    tokenizer_path = get_tokenizer_path(name)
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        tokenizer_path,
        chunk_chars=200,
        overlap_chars=100,
    )
    assert bag(counts_df) == compute_expected_token_counts(rows, tokenizer_path)


def test_counts_edge_case_rows_with_production_settings(spark):
    rows = make_edge_case_rows() + make_edge_case_rows()[-2:]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    assert bag(
        count_tokens(make_documents_df(spark, rows), tokenizer_path)
    ) == compute_expected_token_counts(rows, tokenizer_path)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    n_tokens = len(Tokenizer.from_file(tokenizer_path).encode("a�b"))
    assert bag(count_tokens(docs_df, tokenizer_path)) == {(1, 3, n_tokens): 1}


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        ).collect()
        == []
    )
