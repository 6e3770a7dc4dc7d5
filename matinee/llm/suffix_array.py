"""A suffix array over integers with vectorised multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matinee.llm.arrays import run_start_mask


class Matches(NamedTuple):
    """The ``patterns`` whose first ``length`` symbols match, each with its suffix array range ``[low, high)``."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``symbols``, which must be in ``[0, 2**31)`` and end with a unique sentinel.

    Suffixes are sorted by prefix doubling, with each pass sorting only those that are still tied
    (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.starts = np.arange(len(symbols), dtype=np.int32)
        ranks = symbols.astype(np.int32)
        tied = self.starts.copy()
        prefix_length = 1
        while len(tied):
            starts = self.starts[tied]
            keys = (ranks[starts].astype(np.int64) << 32) | ranks.take(
                starts + prefix_length, mode="clip"
            )
            order = np.argsort(keys)
            starts = starts[order]
            is_run_start = run_start_mask(keys[order])
            self.starts[tied] = starts
            ranks[starts] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
            prefix_length = 2 * prefix_length

    def search(self, query: np.ndarray) -> Iterator[Matches]:
        """Binary-search for every suffix of ``query``, yielding the matches at each prefix length until none remain.

        Patterns are identified by their start offset in ``query``, whose last symbol must not occur in ``symbols``.
        """
        patterns = np.arange(len(query))
        low = np.zeros_like(patterns)
        high = np.full_like(patterns, len(self.starts))
        length = 0
        while True:
            targets = query[patterns + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            found = low < high
            if not found.any():
                return
            patterns = patterns[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield Matches(length, patterns, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each range's lower bound: the first suffix whose symbol at ``depth`` is at least the target.

        All suffixes in a range must share their first ``depth`` symbols.
        """
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero((low < high) & (targets > 0))
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_less = self.symbols[self.starts[middle] + depth] < targets[pending]
            low[pending[is_less]] = middle[is_less] + 1
            high[pending[~is_less]] = middle[~is_less]
            pending = pending[low[pending] < high[pending]]
        return low
