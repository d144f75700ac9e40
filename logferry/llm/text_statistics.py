"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import math
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from logferry.llm.words import hash_ngrams, tokenize_whitespace, texts_to_buffer

# Each byte class yields one statistic, based on its fraction of the text's bytes.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "beyond_ascii": bytes(range(128, 256)),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_-=",
    "symbols": b"#$%&*+@^~",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "compressed_share",
    "log_words",
    "mean_word_bytes",
    "short_words",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
    "log_words_per_line",
    "distinct_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Texts without words get all zeros."""
    data, offsets = texts_to_buffer(texts)
    words = tokenize_whitespace(texts)
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    trigrams = hash_ngrams(words.codes.astype(np.uint64), 3)
    class_masks = np.array(
        [
            np.isin(np.arange(256), list(byte_class))
            for byte_class in _BYTE_CLASSES.values()
        ],
        float,
    )
    compressor = zstandard.ZstdCompressor(level=1)

    statistics = np.zeros((len(texts), len(STATISTICS)))
    for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if not (n_words := end - start):
            continue
        content = data[offsets[row] : offsets[row + 1]]
        byte_freqs = np.bincount(content, minlength=256) / len(content)
        nonzero_freqs = byte_freqs[byte_freqs > 0]
        word_counts = _value_counts(words.codes[start:end])
        lines = [line for line in content.tobytes().split(b"\n") if line]
        statistics[row] = (
            # The square root spreads out the low frequencies at which rare byte classes matter.
            *np.sqrt(class_masks @ byte_freqs),
            -nonzero_freqs @ np.log2(nonzero_freqs),
            min(len(compressor.compress(content)) / len(content), 1),
            math.log1p(n_words),
            math.log(word_bytes[start:end].sum() / n_words),
            np.count_nonzero(word_bytes[start:end] <= 3) / n_words,
            len(word_counts) / n_words,
            (word_counts.max() - 1) / n_words,
            (
                len(_value_counts(trigrams[start : end - 2])) / (n_words - 2)
                if n_words > 2
                else 1
            ),
            math.log(n_words / len(lines)),
            len(set(lines)) / len(lines),
        )
    return statistics


def _value_counts(values: np.ndarray) -> np.ndarray:
    """Count the occurrences of each distinct value."""
    sorted_values = np.sort(values)
    return np.diff(
        np.flatnonzero(
            np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
        )
    )
