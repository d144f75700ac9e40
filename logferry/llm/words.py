"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use roughly a dozen times as much memory as the input text.
BATCH_BYTES = 2 * 2**20

# Base for all polynomial hashes, computed modulo 2**64. It is odd, so it has a modular inverse.
HASH_BASE = 0x9E3779B97F4A7C13

_CAPITALS = string.ascii_uppercase.encode()
_SMALL = string.ascii_lowercase.encode()
_NON_ALNUM_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOWER_CASE_TABLE = bytes.maketrans(_CAPITALS, _SMALL)
_LOWER_CASE_ALNUM_TABLE = bytes.maketrans(
    _CAPITALS + _NON_ALNUM_BYTES, _SMALL + b" " * len(_NON_ALNUM_BYTES)
)
# Matches a character from a script written without spaces, or a non-ASCII symbol or space.
_UNICODE_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a text batch. Text n has `codes[bounds[n]:bounds[n + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each token of each text."""
        return hash_strings(self.vocabulary)[self.codes]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and lowercase ASCII letters. Null texts produce no tokens."""
    return _tokenize(texts, _LOWER_CASE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase alphanumeric tokens, one per character for scripts without spaces."""
    tokens = _tokenize(
        pc.replace_substring_regex(texts, _UNICODE_BREAK_PATTERN, r" \1 "),
        _LOWER_CASE_ALNUM_TABLE,
    )
    lowercased = pc.utf8_lower(tokens.vocabulary).dictionary_encode()
    return TokenizedTexts(
        lowercased.dictionary,
        lowercased.indices.to_numpy()[tokens.codes],
        tokens.bounds,
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffer_to_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Zero-copy inverse of `texts_to_buffer`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a uniformly distributed hash for each n-gram of `ngram_size` consecutive hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes += hashes[shift : shift + n_ngrams]
        ngram_hashes *= np.uint64(HASH_BASE)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[n], starts[n] + counts[n])` for every n into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_hash_list_array(hash_arrays: Sequence[np.ndarray]) -> pa.Array:
    """Convert arrays of 64-bit hashes to a column of type `array<bigint>`."""
    offsets = counts_to_offsets([len(hashes) for hashes in hash_arrays]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_arrays).view(np.int64))


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, offsets = texts_to_buffer(texts)
    translated = buffer_to_texts(data.tobytes().translate(translation_table), offsets)
    tokens = pc.ascii_split_whitespace(translated)
    # Leading or trailing whitespace produces an empty token.
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    token_offsets = counts_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], token_offsets
    )
