"""Input features for the toxicity model: sliding windows of words, and subword features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from logferry.llm.words import (
    TokenizedTexts,
    hash_strings,
    concat_ranges,
    texts_to_buffer,
)

# The overlap ensures that any phrase of up to 17 words is fully contained in at least one window.
WINDOW_WORDS, STRIDE_WORDS = 64, 48
TRIGRAM_BITS = 13
_STEM_BYTES = (4, 5, 6, 7)


@dataclass(frozen=True)
class Windows:
    """Sliding windows over texts: the text index (`rows`), start offset and word count of each."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def over(cls, words: TokenizedTexts) -> "Windows":
        """Build windows, aligning the last with the end of its text. Wordless texts get none."""
        counts = words.counts
        last_start = np.maximum(counts - WINDOW_WORDS, 0)
        n_windows = (counts > 0) - (-last_start // STRIDE_WORDS)
        rows = np.repeat(np.arange(len(counts)), n_windows)
        offsets = np.minimum(
            concat_ranges(0 * counts, n_windows) * STRIDE_WORDS, last_start[rows]
        )
        return cls(
            rows, words.bounds[rows] + offsets, np.minimum(counts[rows], WINDOW_WORDS)
        )

    def read(
        self, codes: np.ndarray, selection: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word codes and non-padding mask, shaped (step, window)."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        is_word = steps < self.lengths[selection]
        return codes[self.starts[selection] + steps * is_word], is_word


@dataclass(frozen=True)
class Spelling:
    """Subword features for the vocabulary of a batch.

    Attributes:
        units: Each word's hash, followed by its prefixes of several lengths (0 if it is too short).
        trigrams: The hash bucket of the byte trigram centered on each byte of each word.
        bounds: Offsets into `trigrams`. Word n has `trigrams[bounds[n]:bounds[n + 1]]`.
    """

    units: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spelling":
        data, offsets = texts_to_buffer(vocabulary)
        lengths = np.diff(offsets)
        # Prepend a zero byte to each word to mark its start and the end of the previous word.
        delimited = np.concatenate(
            [np.insert(data, offsets[:-1], 0), np.zeros(9, np.uint8)]
        )
        offsets = offsets + np.arange(len(offsets))

        prefixes = np.ndarray(len(delimited) - 7, "<u8", delimited, strides=1)[
            offsets[:-1] + 1
        ]
        stems = [
            (prefixes & np.uint64(256**n - 1)) * (lengths >= n) for n in _STEM_BYTES
        ]

        centers = delimited[: offsets[-1]].astype(np.uint32)
        trigrams = (np.roll(centers, 1) << 16 | centers << 8 | np.roll(centers, -1)) * (
            centers > 0
        )
        buckets = (trigrams * np.uint32(2654435761)) >> (32 - TRIGRAM_BITS)
        return cls(np.stack([hash_strings(vocabulary), *stems]), buckets, offsets)

    def of_words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated trigrams of the given words and the trigram count per word."""
        counts = self.bounds[codes + 1] - self.bounds[codes]
        return self.trigrams[concat_ranges(self.bounds[codes], counts)], counts


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in `sorted_keys`, or 0 if missing. The first key must be 0."""
    indices = np.searchsorted(sorted_keys, values, "right") - 1
    return indices * (sorted_keys[indices] == values)
