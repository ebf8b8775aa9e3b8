"""Suffix array for a single corpus shard, with vectorized multi-pattern search."""

import numpy as np

from daytally.llm.arrays import in_duplicate_run, run_starts

SENTINEL = 0


class SuffixArray:
    """Suffix array over positive ``symbols``, where a ``SENTINEL`` terminates every comparison.

    The last symbol must be a sentinel.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        size = len(symbols)
        positions = np.arange(size)
        ranks = np.empty(size, np.int64)
        first_symbols, self.order = np.divmod(
            np.sort(symbols.astype(np.int64) * size + positions), size
        )
        is_run_start = run_starts(first_symbols) | (first_symbols == SENTINEL)
        prefix_length = 1
        # Prefix doubling: each pass sorts the remaining tied suffixes by twice as many symbols.
        while len(positions):
            ranks[self.order[positions]] = np.maximum.accumulate(
                positions * is_run_start
            )
            positions = positions[in_duplicate_run(is_run_start)]
            suffixes = self.order[positions]
            keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
            sort_order = np.argsort(keys)
            self.order[positions] = suffixes[sort_order]
            is_run_start = run_starts(keys[sort_order])
            prefix_length = 2 * prefix_length

    def find(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` matching each pattern, given as a slice of ``source``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = source[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for lower bounds in ranges whose suffixes share a ``depth``-symbol prefix."""
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            below_target = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[below_target]] = middle[below_target] + 1
            high[active[~below_target]] = middle[~below_target]
        return low
