"""Executor-side shingle set operations: hashing, sketching, and pairwise comparison within a tile.

A shingle set is a sorted array of 64-bit shingle hashes, all from the same hash function. Its
bottom-k sketch is therefore just its first k values.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from logferry.llm.clusters import union_edges
from logferry.llm.words import (
    counts_to_offsets,
    to_hash_list_array,
    concat_ranges,
    hash_ngrams,
    split_batches_by_bytes,
    tokenize_whitespace,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to be near duplicates.
        sketch_size: The k of the bottom-k sketches.
        miss_rate: Maximum false negative rate of the sketches for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]"
            )
        if not self.least_shared:
            raise ValueError("The sketch is too small for this threshold and miss rate")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def least_shared(self) -> int:
        """Minimum number of shared values to require in a full union sketch, given `miss_rate`."""
        k, t = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * t**n * (1 - t) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes. A text shorter than a shingle is hashed whole."""
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, shingle_size).view(np.int64)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= shingle_size:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
        else:
            sets.append(
                hash_ngrams(hashes[start:end], max(end - start, 1)).view(np.int64)
            )
    return sets


def sketch_texts(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with the size `n`, `digest` and bottom-k `sketch` of its shingle set."""
    for batch in split_batches_by_bytes(batches):
        sets = shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "sketch": to_hash_list_array(
                    [shingles[: rule.sketch_size] for shingles in sets]
                ),
            }
        )


def shingle_texts(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each `text` with its full set of `shingles`."""
    for batch in split_batches_by_bytes(batches):
        sets = shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {"node": batch["node"], "shingles": to_hash_list_array(sets)}
        )


def link_tile(
    tile: pa.Table, k: int, min_shared: int, threshold_ratio: tuple[int, int]
) -> pa.Table:
    """Return enough edges (`a`, `b`) to connect the similar left and right nodes of a tile.

    An inverted index of sketch values generates candidates for each left node. Candidates are
    filtered by the similarity estimated from each pair's union sketch, then verified on the full
    sets. Nodes that are already connected, by their `component` or by an edge found here, are
    not compared.
    """
    shingles = tile["shingles"].combine_chunks()
    values = shingles.flatten().to_numpy()
    sizes = np.diff(shingles.offsets.to_numpy()).astype(np.int64)
    starts = counts_to_offsets(sizes)[:-1]
    sketch_sizes = np.minimum(sizes, k)
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy()
    _, first_rows, inverse = np.unique(
        components, return_index=True, return_inverse=True
    )
    roots = first_rows[inverse]
    numerator, denominator = threshold_ratio

    def is_candidate(n_shared: np.ndarray, n_sketched: np.ndarray) -> np.ndarray:
        return (n_shared >= min_shared) | (
            n_shared * denominator >= n_sketched * numerator
        )

    right_rows = np.flatnonzero(tile["is_right"].to_numpy())
    index_values = values[concat_ranges(starts[right_rows], sketch_sizes[right_rows])]
    order = np.argsort(index_values)
    index_values, index_rows = (
        index_values[order],
        np.repeat(right_rows, sketch_sizes[right_rows])[order],
    )

    edges = [np.empty((2, 0), np.int64)]
    for a in np.flatnonzero(tile["is_left"].to_numpy()):
        shingles_a = values[starts[a] : starts[a] + sizes[a]]
        low, high = (
            np.searchsorted(index_values, shingles_a[:k], side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            index_rows[concat_ranges(low, high - low)], minlength=len(nodes)
        )
        b = np.flatnonzero(
            is_candidate(overlaps, sketch_sizes[a]) & (roots != roots[a])
        )
        if len(b):
            # Pad short sketches with their last value, which the union counts only once.
            padded_indices = starts[b, None] + np.minimum(
                np.arange(k), sketch_sizes[b, None] - 1
            )
            b = b[
                is_candidate(
                    *_compute_sketch_overlaps(shingles_a[:k], values[padded_indices])
                )
            ]
        if len(b):
            shingles_b = values[concat_ranges(starts[b], sizes[b])]
            n_common = np.add.reduceat(
                _isin_sorted(shingles_b, shingles_a),
                counts_to_offsets(sizes[b])[:-1],
                dtype=np.int64,
            )
            b = b[
                n_common * denominator >= (sizes[a] + sizes[b] - n_common) * numerator
            ]
            b = b[np.unique(roots[b], return_index=True)[1]]
            edges.append(np.stack([np.full_like(b, a), b]))
            union_edges(roots, *edges[-1])
    return pa.table(list(nodes[np.hstack(edges)]), names=["a", "b"])


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values[
            np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
        ]
        == values
    )


def _compute_sketch_overlaps(
    sketch: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared value count and size of the union sketch of `sketch` and each candidate."""
    is_distinct = np.ones(candidates.shape, bool)
    is_distinct[:, 1:] = candidates[:, 1:] != candidates[:, :-1]
    is_shared = _isin_sorted(candidates, sketch)
    n_candidate_only = np.cumsum(is_distinct & ~is_shared, axis=1)
    union_rank = np.searchsorted(sketch, candidates, "right") + n_candidate_only
    k = candidates.shape[1]
    n_shared = (is_distinct & is_shared & (union_rank <= k)).sum(axis=1)
    return n_shared, np.minimum(len(sketch) + n_candidate_only[:, -1], k)
