"""Bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """Priority queue of positions keyed by ranks below ``n_ranks``, popped one bucket at a time.

    The leaf bitmap has a bit set for each non-empty bucket, and each higher level has a bit set for
    each non-zero word below it. Finding the minimum rank takes one find-first-set per level,
    regardless of queue size. Individual entries cannot be removed, so callers must skip stale ones.
    """

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) - 1) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks >= ``n_ranks`` are ignored."""
        valid_indices = (ranks < self._n_ranks).nonzero()[0]
        if not len(valid_indices):
            return
        order = valid_indices[ranks[valid_indices].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest rank and return it with all its positions, in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit
