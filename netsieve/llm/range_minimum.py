"""A sparse table for vectorised range-minimum queries over an integer array."""

import numpy as np


class SparseTable:
    """Range-minimum index. Level k stores the minimum of the 2**k values starting at each index."""

    def __init__(self, values: np.ndarray):
        self._levels: list[np.ndarray] = []
        while len(values):
            width = 1 << len(self._levels)
            self._levels.append(values)
            values = np.minimum(values[:-width], values[width:])

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        query_levels = np.frexp(ends - starts)[1] - 1
        minima = np.empty(len(starts), np.int64)
        for k, level in enumerate(self._levels):
            mask = query_levels == k
            minima[mask] = np.minimum(level[starts[mask]], level[ends[mask] - (1 << k)])
        return minima

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, return the largest end with all of ``[start, end)`` >= its threshold."""
        ends = starts
        for k, level in reversed(list(enumerate(self._levels))):
            can_extend = (ends < len(level)) & (
                level.take(ends, mode="clip") >= thresholds
            )
            ends = ends + can_extend * (1 << k)
        return ends

    def reach_left(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each end, return the smallest start with all of ``[start, end)`` >= its threshold."""
        starts = ends
        for k, level in reversed(list(enumerate(self._levels))):
            candidates = starts - (1 << k)
            can_extend = (candidates >= 0) & (
                level.take(candidates, mode="clip") >= thresholds
            )
            starts = np.where(can_extend, candidates, starts)
        return starts
