"""Wavelet tree for range successor queries: the smallest values in a range at or above a bound."""

import numpy as np

from linkloom.llm.ragged import running_sum

_LOW_BITS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class _Level:
    """Bit vector with one bit per value. The next level is partitioned by this bit, zeros first."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = running_sum(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its zero-bit and one-bit child ranges in the next level."""
        word_indices = ranges >> 6
        ones_in_word = np.bitwise_count(
            self._words[word_indices] & _LOW_BITS[ranges & 63]
        )
        ones = self._ones_before[word_indices] + ones_in_word
        return ranges - ones, self._zeros + ones


class WaveletTree:
    """Wavelet tree over values below ``limit``, with each level's nodes stored contiguously.

    All queries are vectorized. Ranges are passed as a two-row array of starts and ends.
    """

    def __init__(self, values: np.ndarray, limit: int):
        self._limit, self._levels = limit, []
        for shift in reversed(range(limit.bit_length())):
            bits = values >> shift & 1 == 1
            self._levels.append((shift, _Level(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def successors(
        self, ranges: np.ndarray, bounds: np.ndarray, count: int
    ) -> list[np.ndarray]:
        """Return each range's ``count`` smallest values >= its bound, padded with ``limit``."""
        n_below = self._count_below(ranges, np.minimum(bounds, self._limit))
        results = [np.full(len(bounds), self._limit) for _ in range(count)]
        for offset, values in enumerate(results):
            in_range = np.flatnonzero(n_below + offset < ranges[1] - ranges[0])
            values[in_range] = self._select(
                ranges[:, in_range], n_below[in_range] + offset
            )
        return results

    def _count_below(self, ranges: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(bounds), np.int64)
        for shift, level in self._levels:
            zeros, ones = level.children(ranges)
            bits = bounds >> shift & 1
            counts += bits * (zeros[1] - zeros[0])
            ranges = np.where(bits, ones, zeros)
        return counts

    def _select(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the k-th smallest value in each range, with zero-based k given by ``ranks``."""
        values = np.zeros(len(ranks), np.int64)
        for _, level in self._levels:
            zeros, ones = level.children(ranges)
            bits = ranks >= zeros[1] - zeros[0]
            values = 2 * values + bits
            ranks = ranks - bits * (zeros[1] - zeros[0])
            ranges = np.where(bits, ones, zeros)
        return values
