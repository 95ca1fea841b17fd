"""An R-tree over count vectors, used to find candidates for set similarity search.

A set's tokens are hashed into buckets, and its count vector holds the number of tokens in each.
The sum of the element-wise minima of two count vectors is an upper bound on the sets' overlap.
The same sum against a bounding box's upper corner bounds the overlap with every set in the box.
"""

from typing import NamedTuple

import numpy as np

from linkloom.llm.ragged import RaggedArray

_FAN_OUT = 8
_MAX_GROUPS = 8192


class Points(NamedTuple):
    """Sets represented as points, or bounding boxes represented by their best-case corner.

    Each set has ``counts``, a size and a reach (the maximum size of a set it could match).
    """

    counts: np.ndarray
    sizes: np.ndarray
    reaches: np.ndarray

    def take(self, indices: np.ndarray | int) -> "Points":
        return Points(self.counts[indices], self.sizes[indices], self.reaches[indices])

    def boxes(self) -> "Points":
        """Return one bounding box for every ``_FAN_OUT`` consecutive entries."""
        starts = np.arange(0, len(self.sizes), _FAN_OUT)
        return Points(
            np.maximum.reduceat(self.counts, starts),
            np.minimum.reduceat(self.sizes, starts),
            np.maximum.reduceat(self.reaches, starts),
        )


def count_vectors(sets: RaggedArray) -> np.ndarray:
    """Return one row of bucket counts for each set of hashed tokens.

    The number of buckets is close to the average set size. With far fewer, all counts would be
    near their mean and unrelated sets would look similar.
    """
    n_buckets = min(_MAX_GROUPS, 1 << (len(sets.values) // len(sets)).bit_length())
    flat_indices = sets.each(np.arange(len(sets)) * n_buckets) + (
        sets.values & (n_buckets - 1)
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=len(sets) * n_buckets)
        .astype(np.int32)
        .reshape(-1, n_buckets)
    )


class CountTree:
    """A bulk-loaded R-tree in which the children of node ``n`` start at index ``n * _FAN_OUT``."""

    def __init__(self, points: Points):
        coordinates = np.column_stack([points.sizes, points.counts])
        self._order = _bulk_load_order(coordinates, np.arange(len(coordinates)))
        self._levels = [points.take(self._order)]
        while len(self._levels[-1].sizes) > _FAN_OUT:
            self._levels.append(self._levels[-1].boxes())

    def search(self, probe: Points, threshold_pct: int) -> np.ndarray:
        """Return sorted indices of the points that may meet the Jaccard threshold for ``probe``."""
        counts, size, max_partner_size = probe
        nodes = np.zeros(1, np.int64)
        for level in reversed(self._levels):
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(level.sizes)]
            nodes = nodes[
                (level.sizes[nodes] <= max_partner_size)
                & (level.reaches[nodes] >= size)
            ]
            max_overlap = np.minimum(level.counts[nodes], counts).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(
                    max_overlap, size, level.sizes[nodes], threshold_pct
                )
            ]
        return np.sort(self._order[nodes])


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Return whether two sets have a Jaccard similarity of at least ``threshold_pct`` percent."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _bulk_load_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort points along their widest axis, split them into full subtrees and recurse into each."""
    if len(indices) <= _FAN_OUT:
        return indices
    widest_axis = np.ptp(coordinates[indices], axis=0).argmax()
    indices = indices[np.argsort(coordinates[indices, widest_axis], kind="stable")]
    subtree_size = _FAN_OUT
    while subtree_size * _FAN_OUT < len(indices):
        subtree_size *= _FAN_OUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate(
        [_bulk_load_order(coordinates, subtree) for subtree in subtrees]
    )
