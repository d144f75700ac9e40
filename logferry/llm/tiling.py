"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from collections import defaultdict, deque

import numpy as np

from logferry.llm.words import HASH_BASE, counts_to_offsets

_INVERSE_BASE = pow(HASH_BASE, -1, 2**64)


class HashedTokens:
    """A text's token hashes, with prefix sums for computing the Karp-Rabin hash of any window."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        powers = np.cumprod(np.full(len(tokens), HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(tokens), _INVERSE_BASE, np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]


class _TilingState:
    """Tiling state of one text: its marked tokens and remaining candidate start positions."""

    def __init__(self, text: HashedTokens) -> None:
        self.text = text
        self.marked = np.zeros(len(text.tokens), bool)
        self.starts = np.arange(len(text.tokens))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the unmarked windows of the given length."""
        starts = self.starts[self.starts + length <= len(self.marked)]
        n_marked = counts_to_offsets(self.marked)
        starts = starts[n_marked[starts + length] == n_marked[starts]]
        return starts, self.text.hashes(starts, length)


def greedy_tiles(
    item: HashedTokens, doc: HashedTokens, min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest unmarked matches and return (item start, doc start, length) tiles.

    Tiles never overlap, but may appear in a different order in the two texts. Ties between matches
    of equal length are broken by the earliest position in the item, then in the document.
    """
    states = _TilingState(item), _TilingState(doc)
    tiles, max_length = [], len(item.tokens)
    while max_length >= min_match:
        for state, (starts, _) in zip(
            states, _find_matching_windows(states, min_match)
        ):
            state.starts = starts
        if not len(states[0].starts):
            break
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if len(_find_matching_windows(states, mid)[0][0]):
                length = mid
            else:
                max_length = mid - 1
        tiles += _mark_tiles(states, length)
        max_length = length - 1
    return tiles


def _find_matching_windows(
    states: tuple[_TilingState, _TilingState], length: int
) -> list[tuple[np.ndarray, ...]]:
    """For each text, return the starts and hashes of unmarked windows also found in the other."""
    windows = [state.windows(length) for state in states]
    match_masks = [
        np.isin(current[1], other[1])
        for current, other in zip(windows, reversed(windows))
    ]
    return [
        (starts[mask], hashes[mask])
        for (starts, hashes), mask in zip(windows, match_masks)
    ]


def _mark_tiles(
    states: tuple[_TilingState, _TilingState], length: int
) -> list[tuple[int, int, int]]:
    """Mark and return the tiles of the given length. Hash matches are verified token by token."""
    item, doc = states
    item_windows, doc_windows = (
        zip(s.tolist(), h.tolist()) for s, h in _find_matching_windows(states, length)
    )
    doc_starts_by_hash = defaultdict(deque)
    for start, window_hash in doc_windows:
        doc_starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in item_windows:
        item_span = slice(start, start + length)
        candidates = doc_starts_by_hash[window_hash]
        if item.marked[item_span].any():
            continue
        while candidates and doc.marked[candidates[0] : candidates[0] + length].any():
            candidates.popleft()
        for doc_start in candidates:
            doc_span = slice(doc_start, doc_start + length)
            is_match = np.array_equal(
                item.text.tokens[item_span], doc.text.tokens[doc_span]
            )
            if is_match and not doc.marked[doc_span].any():
                item.marked[item_span] = doc.marked[doc_span] = True
                tiles.append((start, doc_start, length))
                break
    return tiles
