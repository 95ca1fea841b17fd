"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Adjacent values in Gray code order tend to share their leading bits, even at boundaries where binary
order flips them all. Each node therefore covers a contiguous range in that order and stores the
bits common to the range that no ancestor already stores. A search accumulates the Hamming distance
along each path and prunes a subtree once it exceeds the threshold (Tang et al., 2015).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4

# Number of (probe, node) visits processed per batch, which bounds memory use during a search.
_VISITS_PER_BATCH = 16_384


class _Level(NamedTuple):
    """A tree level with one row of siblings per parent. Each node covers ``span`` fingerprints."""

    masks: np.ndarray
    patterns: np.ndarray
    span: int


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """A bulk-loaded tree. The masks on each root-to-leaf path are disjoint and cover all 64 bits."""

    def __init__(self, fingerprints: np.ndarray):
        self.visits = 0
        self._order = np.argsort(gray_rank(fingerprints))
        self._codes = patterns = fingerprints[self._order]
        self._levels: list[_Level] = []
        masks = ~np.zeros_like(patterns)
        while len(patterns) > 1:
            masks = _group_siblings(masks)
            patterns = _group_siblings(patterns)
            parent_masks = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            node_masks = (
                masks if len(parent_masks) == 1 else masks & ~parent_masks[:, None]
            )
            self._levels.insert(
                0,
                _Level(
                    node_masks, patterns & node_masks, _FAN_OUT ** len(self._levels)
                ),
            )
            masks, patterns = parent_masks, patterns[:, 0]

    def close_pairs(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (left indices, right indices, Hamming distances) within ``max_distance``.

        Each fingerprint searches only its predecessors in Gray order, so each pair appears once.
        """
        indices = np.arange(len(self._codes) if self._levels else 0)
        stack = _split_batches(
            0, indices, np.zeros_like(indices), np.zeros(len(indices), np.uint8)
        )
        while stack:
            depth, probes, nodes, partial_distances = stack.pop()
            self.visits += len(probes)
            masks, patterns, span = self._levels[depth]
            diff_bits = (
                self._codes[probes, None] & masks.take(nodes, 0)
            ) ^ patterns.take(nodes, 0)
            distances = (
                partial_distances[:, None] + np.bitwise_count(diff_bits)
            ).ravel()
            hits = np.flatnonzero(distances <= max_distance)
            probes = probes[hits // _FAN_OUT]
            children = nodes[hits // _FAN_OUT] * _FAN_OUT
            children += hits % _FAN_OUT
            before = np.flatnonzero(children * span < probes)
            probes = probes[before]
            children = children[before]
            distances = distances[hits[before]]
            if span == 1:
                yield self._order[probes], self._order[children], distances
            else:
                stack += _split_batches(depth + 1, probes, children, distances)


def _group_siblings(values: np.ndarray) -> np.ndarray:
    """Reshape into rows of siblings. The last is edge-padded; padding comes after every probe."""
    return np.pad(values, (0, -len(values) % _FAN_OUT), mode="edge").reshape(
        -1, _FAN_OUT
    )


def _split_batches(depth: int, *columns: np.ndarray) -> list[tuple]:
    starts = range(0, len(columns[0]), _VISITS_PER_BATCH)
    return [
        (depth, *(column[i : i + _VISITS_PER_BATCH] for column in columns))
        for i in starts
    ]
