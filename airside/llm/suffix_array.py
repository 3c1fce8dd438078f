"""A suffix array over one shard of word ids, with vectorized multi-pattern search.

Id 0 is a sentinel: it terminates every text, replaces words that appear in no pattern, and never matches.
"""

from collections.abc import Iterator

import numpy as np


class SuffixArray:
    """The ``starts`` of all suffixes of ``ids`` that begin with a word, sorted by word id up to the next sentinel."""

    def __init__(self, ids: np.ndarray) -> None:
        """Build the array by prefix doubling. Each pass sorts only the suffixes that are tied and have words left."""
        self.ids = ids
        self.starts = np.flatnonzero(ids)
        sentinels = np.flatnonzero(ids == 0)
        suffix_lengths = np.repeat(
            sentinels, np.diff(sentinels, prepend=-1)
        ) - np.arange(len(ids))

        rank = ids.astype(np.int64)
        tied = np.arange(len(self.starts))
        depth = 1
        base = max(len(ids), int(ids.max())) + 1
        while len(tied):
            starts = self.starts[tied]
            keys = rank[starts] * base + rank[starts + depth]
            order = np.argsort(keys)
            starts, keys = starts[order], keys[order]
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            self.starts[tied] = starts
            rank[starts] = 1 + np.maximum.accumulate(
                np.where(is_boundary[:-1], tied, 0)
            )
            depth *= 2
            tied = tied[
                ~(is_boundary[:-1] & is_boundary[1:])
                & (suffix_lengths[starts] >= depth)
            ]

    def matches(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Search for every suffix of ``patterns``, narrowing its range of `starts` one word at a time.

        For each match length from 1 up, yield the length, the positions in ``patterns`` with a match of that length,
        and the bounds of their ranges. The last length yielded for a position is its longest match.
        """
        positions = np.flatnonzero(patterns)
        first_words = self.ids[self.starts]
        low, high = (
            np.searchsorted(first_words, patterns[positions], side)
            for side in ("left", "right")
        )
        length = 1
        while (found := low < high).any():
            positions, low, high = positions[found], low[found], high[found]
            yield length, positions, low, high
            target_ids = patterns[positions + length]
            low = self._first_at_least(
                target_ids, length, low, np.where(target_ids > 0, high, low)
            )
            high = self._first_at_least(
                target_ids + 1, length, low, np.where(target_ids > 0, high, low)
            )
            length += 1

    def _first_at_least(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            below = self.ids[self.starts[middle] + depth] < target_ids[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low
