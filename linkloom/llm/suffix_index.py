"""Internal pattern matching: find repeated occurrences of a sequence's dyadic blocks.

A block at ``level`` has ``2 ** level`` symbols and starts at a multiple of that length. Suffixes
that begin with the block form a contiguous range of the suffix array, and prefix doubling computes
all these ranges while sorting. They take linear space and support every query without hashing.
"""

import numpy as np

from linkloom.llm.ragged import run_bounds
from linkloom.llm.range_successor import WaveletTree


class SuffixIndex:
    """Suffix index supporting block searches at ``first_level`` and above.

    The last element of ``symbols`` must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray, first_level: int):
        self.size = size = len(symbols)
        suffixes = np.arange(size, dtype=np.int32)
        tied = np.arange(size, dtype=np.int32)
        self._ranks = np.empty(size, np.int32)
        group_sizes = np.empty(size, np.int32)
        self._stretches: list[tuple[np.ndarray, np.ndarray]] = []
        self._searchable, keys = tied[:0].copy(), symbols
        while len(tied):
            width, order = 1 << self.levels, np.argsort(keys)
            suffixes[tied] = positions = suffixes[tied[order]]
            bounds = run_bounds(keys[order])
            counts = np.diff(bounds).astype(np.int32)
            self._ranks[positions] = np.repeat(tied[bounds[:-1]], counts)
            group_sizes[positions] = tie_counts = np.repeat(counts, counts)
            self._stretches.append(
                (self._ranks[::width].copy(), group_sizes[::width].copy())
            )
            tied = tied[tie_counts > 1]
            positions = positions[tie_counts > 1]
            keys = (
                self._ranks[positions].astype(np.int64) * size
                + self._ranks[positions + width]
            )
            if width == 1 << first_level:
                self._searchable = tied
        # Omit suffixes with a unique prefix, since they never fall in a queried range.
        self._tree = WaveletTree(suffixes[self._searchable], size)

    @property
    def levels(self) -> int:
        """The number of levels. All blocks at or above the last level are unique."""
        return len(self._stretches)

    def repeated_blocks(self, level: int) -> np.ndarray:
        """Return the start positions of the blocks at ``level`` that occur more than once."""
        return np.flatnonzero(self._stretches[level][1] > 1) << level

    def occurrences(
        self, level: int, blocks: np.ndarray, min_pos: np.ndarray
    ) -> list[np.ndarray]:
        """Return the first two occurrences of each repeated block at or after ``min_pos``.

        Missing occurrences are reported as the sequence length.
        """
        start, count = (column[blocks >> level] for column in self._stretches[level])
        start = np.searchsorted(self._searchable, start)
        return self._tree.successors(np.array([start, start + count]), min_pos, 2)

    def extend(
        self, positions: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the maximal run with each period around ``position + [0, period)``.

        Both ends skip over blocks that recur one period later, first using increasing block sizes
        while aligned, then decreasing sizes.
        """
        starts, ends = positions.copy(), positions.copy()
        ascending = [(level, 1 << level) for level in range(self.levels)]
        for level, phase in [
            *ascending,
            *((level, 0) for level, _ in reversed(ascending)),
        ]:
            width = 1 << level
            mask = width + phase - 1
            right = np.flatnonzero(ends & mask == phase)
            ends[right] += width * self._recurs(level, ends[right], periods[right])
            left = np.flatnonzero((starts & mask == phase) & (starts > 0))
            starts[left] -= width * self._recurs(
                level, starts[left] - width, periods[left]
            )
        return starts, ends + periods

    def _recurs(self, level: int, blocks: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        start, count = (column[blocks >> level] for column in self._stretches[level])
        offset = self._ranks[blocks + shifts] - start
        return (offset >= 0) & (offset < count)
