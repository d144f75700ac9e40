"""Exact token counts for documents of any length, using overlap resynchronisation.

Tokenizing a text is single-threaded and takes about 100 times the text's size in memory. Large
documents are therefore split into overlapping chunks, which separate tasks encode with offsets.
A split can fall anywhere, so both ends of a chunk may be encoded incorrectly. Adjacent chunks are
merged at a *stable boundary*, a position where:

- both encodings start a word and produce the same tokens for it;
- the distance to both split points exceeds the longest added token, with two more whole words
  before the end of the left chunk.

Pre-tokenization runs left to right with a short lookahead, and each word is encoded independently.
If the left chunk starts correctly, it is thus correct up to such a boundary, and the right chunk is
correct from there on. If an overlap has no stable boundary, the document is split again with wider
overlaps.
"""

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from logferry.frames import total, union_all
from logferry.llm.corpus import KEY_SCHEMA, select_keyed_texts, repeat_rows
from logferry.llm.words import (
    counts_to_offsets,
    split_batches_by_bytes,
    buffer_to_texts,
    texts_to_buffer,
)
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize

_CHUNK_GROWTH_FACTOR = 8
_LOOK_AHEAD_WORDS = 2
_LOOK_AHEAD_CHARS = 8
_BOUNDARIES_PER_END = 64  # Keep the candidates closest to the middle of each overlap.
_CACHE_BYTES = (
    8 * 2**20
)  # Duplicate words within a batch of this size are encoded once.
_ENCODE_BYTES = 2**17  # Batch size per tokenizer call.

_CHUNK_SCHEMA = (
    f"{KEY_SCHEMA}, n_bytes bigint, start bigint, is_last boolean, text string"
)
_ENCODED_CHUNK_SCHEMA = (
    f"{KEY_SCHEMA}, n_bytes bigint, start bigint, is_last boolean, copies bigint,"
    " n_tokens bigint, head map<string, bigint>, tail map<string, bigint>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, UTF-8 `n_bytes`, and `n_tokens` as if its text were encoded whole.

    `tokenizer_file` is a JSON file for the `tokenizers` library and only needs to be readable by
    the driver. No special tokens are added, and truncation and padding are disabled.

    Null texts are treated as empty and have no tokens. Invalid UTF-8 bytes are encoded as U+FFFD.
    Duplicate rows and rows with a null id each produce an output row. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise ValueError("The overlap must be positive and at most half a chunk")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    text_or_empty = F.coalesce("text", F.lit(""))
    texts = select_keyed_texts(docs).select(
        "key",
        F.octet_length(text_or_empty).cast("bigint").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty).alias("text"),
    )
    is_single_chunk = F.col("n_bytes") <= chunk_chars
    schema = f"{KEY_SCHEMA}, n_bytes bigint, n_tokens bigint"
    counts = [
        texts.filter(is_single_chunk).mapInArrow(
            partial(_count_single_chunk_tokens, definition), schema
        )
    ]

    large_texts = pending = texts.filter(~is_single_chunk)
    while True:
        merged_counts = materialize(
            _count_chunked_tokens(pending, definition, chunk_chars, overlap_chars),
            "counts",
        )
        counts.append(repeat_rows(merged_counts.filter("is_aligned"), F.col("copies")))
        unaligned_keys = merged_counts.filter("NOT is_aligned").select("key")
        if unaligned_keys.isEmpty():
            return union_all(
                df.select("key.doc_id", "n_bytes", "n_tokens") for df in counts
            )
        pending = join_lookup(large_texts, unaligned_keys, "key", "left_semi")
        overlap_chars *= _CHUNK_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _count_chunked_tokens(
    texts: DataFrame, definition: Broadcast, length: int, overlap: int
) -> DataFrame:
    """For each key, return whether all its chunks could be aligned and, if so, its token count."""
    chunks = (
        texts.mapInArrow(partial(_split_into_chunks, length, overlap), _CHUNK_SCHEMA)
        .groupBy("key", "n_bytes", "start", "is_last")
        .agg(F.count("*").alias("copies"), F.first("text").alias("text"))
    )
    encoded = chunks.mapInArrow(
        partial(_encode_chunks, definition, overlap), _ENCODED_CHUNK_SCHEMA
    )

    next_head = F.lead("head").over(Window.partitionBy("key").orderBy("start"))
    boundary = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("following"))
    )
    net_tokens = F.col("tail")[boundary] - F.col("following")[boundary]
    chunk_tokens = F.when(F.col("is_last"), F.col("n_tokens")).otherwise(net_tokens)
    chunk_counts = encoded.withColumn("following", next_head).withColumn(
        "own", chunk_tokens
    )
    return chunk_counts.groupBy("key", "n_bytes", "copies").agg(
        total("own").alias("n_tokens"),
        F.bool_and(F.isnotnull("own")).alias("is_aligned"),
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = (
        None  # It would only add special tokens and trim offsets.
    )
    return tokenizer


def _split_into_chunks(
    length: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        chunks = [
            (row, start, start + length >= len(text), text[start : start + length])
            for row, text in enumerate(batch["text"].to_pylist())
            for start in range(0, max(len(text) - overlap, 1), length - overlap)
        ]
        rows, *chunk_columns = map(list, zip(*chunks))
        doc_columns = batch.select(["key", "n_bytes"]).take(rows).columns
        names = ["key", "n_bytes", "start", "is_last", "text"]
        yield pa.record_batch(
            [*doc_columns, *map(pa.array, chunk_columns)], names=names
        )


def _encode_chunks(
    definition: Broadcast, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each chunk's token count and the candidate boundaries in its `head` and `tail`."""
    tokenizer = None
    boundaries_type = pa.map_(pa.string(), pa.int64())
    for batch in split_batches_by_bytes(batches):
        tokenizer = tokenizer or _load_tokenizer(definition.value)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        margin = (
            max((len(token.content) for token in added_tokens), default=0)
            + _LOOK_AHEAD_CHARS
        )
        counts, heads, tails = [], [], []
        for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
            words = _EncodedWords(
                tokenizer.encode(text, add_special_tokens=False), start
            )
            counts.append(len(words.encoding))
            heads.append(words.boundaries(margin, overlap - margin))
            tails.append(
                words.boundaries(len(text) - overlap + margin, len(text) - margin)
            )
        yield (
            batch.drop_columns("text")
            .append_column("n_tokens", pa.array(counts))
            .append_column("head", pa.array(heads, boundaries_type))
            .append_column("tail", pa.array(tails, boundaries_type))
        )


class _EncodedWords:
    """Word-level view of a chunk's encoding. `origin` is the chunk's offset in the full text."""

    def __init__(self, encoding: Encoding, origin: int) -> None:
        self.encoding = encoding
        self.origin = origin
        self.ids = encoding.ids
        self.first_tokens = np.flatnonzero(
            np.diff(encoding.word_ids, prepend=-1)
        ).tolist()
        offsets = encoding.offsets
        self.starts = [offsets[token][0] for token in self.first_tokens]

    def boundaries(self, low: int, high: int) -> dict[str, int]:
        """Map words between two offsets, keyed by span and token ids, to the preceding token count."""
        first, end = np.searchsorted(self.starts, [low, high]).tolist()
        first = max(first, 1)
        end = end - _LOOK_AHEAD_WORDS
        nearest = sorted(
            range(first, end), key=lambda i: abs(2 * self.starts[i] - low - high)
        )
        return {
            self._describe(i): self.first_tokens[i]
            for i in nearest[:_BOUNDARIES_PER_END]
        }

    def _describe(self, index: int) -> str:
        span = [self.origin + start for start in self.starts[index : index + 2]]
        return f"{span} {self.ids[self.first_tokens[index] : self.first_tokens[index + 1]]}"


def _count_single_chunk_tokens(
    definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the tokens of texts that fit in a single chunk and therefore need no offsets."""
    tokenizer = count_fn = None
    for batch in split_batches_by_bytes(batches, _CACHE_BYTES):
        if tokenizer is None:
            tokenizer = _load_tokenizer(definition.value)
            count_fn = (
                _count_tokens_by_word
                if _has_stable_space_boundaries(tokenizer)
                else _count_tokens_per_text
            )
        n_tokens = pa.array(count_fn(tokenizer, batch["text"]))
        yield batch.drop_columns("text").append_column("n_tokens", n_tokens)


def _has_stable_space_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether a space after a visible character is always a stable boundary.

    This holds for plain byte-level tokenizers, whose words contain only leading spaces.
    """
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        tokenizer.normalizer is None
        and all(
            pre_tokenizer_config.get(name) == value
            for name, value in expected_config.items()
        )
        and not any(
            " " in token.content or token.lstrip or token.rstrip or token.single_word
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _count_tokens_by_word(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Count tokens by splitting at stable space boundaries and encoding each distinct segment once."""
    data, offsets = texts_to_buffer(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (data[1:] == 0x20)
    is_split_point[offsets] = True
    split_points = np.flatnonzero(is_split_point)
    segments = buffer_to_texts(data, split_points).dictionary_encode()
    n_tokens = _count_tokens_per_text(tokenizer, segments.dictionary)[
        segments.indices.to_numpy()
    ]
    return np.diff(counts_to_offsets(n_tokens)[np.searchsorted(split_points, offsets)])


def _count_tokens_per_text(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    """Count each text's tokens independently, passing each batch as one pre-tokenized input."""
    counts = [np.zeros(0, np.int64)]
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": texts})], _ENCODE_BYTES
    ):
        batch_texts = batch["text"].to_pylist()
        encoding = tokenizer.encode(
            batch_texts, is_pretokenized=True, add_special_tokens=False
        )
        counts.append(
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch_texts)
            )
        )
    return np.concatenate(counts)
