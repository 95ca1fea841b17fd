"""Exact top-k maximum inner product search over sparse vectors.

Vectors are processed by descending norm, in buckets of similar norm (Teflioudi et al., 2015). Each
query's current top k sets a score threshold, and candidates pass three checks of increasing cost:

1. By Cauchy-Schwarz, a bucket is pruned if its max norm times the query's is below the threshold.
2. Within a bucket, the query's weak coordinates together contribute far less than the threshold.
   Their posting lists are skipped, and their contribution is bounded by norm and by coordinate.
3. The remaining candidates are rescored exactly in integer arithmetic.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linkloom.llm.ragged import RaggedArray, batch_ranges_by_size, running_sum

# A bucket ends where norms drop below this fraction of its maximum, subject to the size limits.
_BUCKET_NORM_RATIO = 0.9
_MIN_BUCKET_SIZE = 64
_MAX_BUCKET_SIZE = 1024

# Fraction of the threshold that weak coordinates may contribute. Higher values prune less.
_WEAK_SHARE = 0.25

_PRODUCTS_PER_BATCH = 1 << 21

# Bounds are computed in floating point, so widen them by far more than the rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


class Vectors(NamedTuple):
    """Sparse vectors: distinct indices (``axes``) and non-negative integer values (``amounts``)."""

    axes: RaggedArray
    amounts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The row index of each stored value."""
        return self.axes.each(np.arange(len(self.axes)))

    def take(self, rows: np.ndarray) -> "Vectors":
        return Vectors(
            self.axes.take(rows), self.axes.with_values(self.amounts).take(rows).values
        )

    def where(self, mask: np.ndarray) -> "Vectors":
        return Vectors(self.axes.where(mask), self.amounts[mask])

    def lengths(self) -> np.ndarray:
        """Return the Euclidean norm of each vector."""
        return np.sqrt(
            np.bincount(self.owners, self.amounts.astype(float) ** 2, len(self.axes))
        )


class TopProducts:
    """The running top ``k`` positive inner products per query, with ties broken by ascending id.

    ``hits`` has three rows: query index, vector id and inner product.
    """

    def __init__(self, queries: Vectors, k: int):
        self.hits = np.empty((3, 0), np.int64)
        self.rescored = 0
        self._queries, self._k = queries, k
        self._lengths = queries.lengths() * _TOLERANCE_FACTOR
        self._floors = np.ones(len(queries.axes), np.int64)
        self._dimensions = int(queries.axes.values.max(initial=0)) + 1

    def offer(self, ids: np.ndarray, vectors: Vectors) -> None:
        """Update the top k with a batch of vectors, pruning by thresholds from earlier batches."""
        norms = vectors.lengths()
        for rows in _buckets(norms):
            active_queries = np.flatnonzero(
                self._lengths * norms[rows[0]] >= self._floors
            )
            if not len(active_queries):
                return
            bucket = _Bucket(vectors.take(rows), self._dimensions)
            new_hits = []
            costs = self._queries.axes.lengths[active_queries] * len(rows)
            for start, end in batch_ranges_by_size(costs, _PRODUCTS_PER_BATCH):
                query_indices = active_queries[start:end]
                hits = bucket.search(
                    self._queries.take(query_indices), self._floors[query_indices]
                )
                new_hits += [
                    (query_indices[query], ids[rows[row]], score)
                    for query, row, score in hits
                ]
            self.rescored += bucket.rescored
            self._keep_best(np.hstack([self.hits, *new_hits]))

    def _keep_best(self, hits: np.ndarray) -> None:
        if hits.shape == self.hits.shape:
            return
        queries, _, scores = hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(len(queries)) - np.searchsorted(queries, queries) + 1
        self._floors[queries[ranks == self._k]] = scores[ranks == self._k]
        self.hits = hits[:, ranks <= self._k]


def _buckets(norms: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_NORM_RATIO, side="right"
            )
            - start
        )
        end = start + min(max(n_similar, _MIN_BUCKET_SIZE), _MAX_BUCKET_SIZE)
        yield order[start:end]
        start = end


class _Bucket:
    """An inverted index of vectors, with one posting list of rows and values per dimension."""

    def __init__(self, vectors: Vectors, dimensions: int):
        self.rescored = 0
        self._size = len(vectors.axes)
        self._squares = vectors.lengths() ** 2 * _TOLERANCE_FACTOR
        flat_indices = (
            vectors.axes.values.astype(np.int64) * self._size + vectors.owners
        )
        order = np.argsort(flat_indices)
        self._cells = flat_indices[order]
        posting_counts = np.bincount(vectors.axes.values, minlength=dimensions)
        rows = RaggedArray.of_lengths(self._cells % self._size, posting_counts)
        self._lists = Vectors(rows, vectors.amounts[order])
        self._largest = np.zeros(len(posting_counts), np.int64)
        np.maximum.at(self._largest, vectors.axes.values, vectors.amounts)

    def search(self, queries: Vectors, thresholds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (query, row, inner product) that meet the query's threshold."""
        queries = queries.where(self._largest[queries.axes.values] > 0)
        candidates = np.array(
            np.nonzero(self._bounds(queries, thresholds) >= thresholds[:, None])
        )
        self.rescored += candidates.shape[1]
        for start, end in batch_ranges_by_size(
            queries.axes.lengths[candidates[0]], _PRODUCTS_PER_BATCH
        ):
            query_indices, rows = candidates[:, start:end]
            products = self._products(queries.take(query_indices), rows)
            yield np.array([query_indices, rows, products])[
                :, products >= thresholds[query_indices]
            ]

    def _bounds(self, queries: Vectors, thresholds: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product of each query with each row."""
        max_scores = queries.amounts * self._largest[queries.axes.values]
        order = np.lexsort((max_scores, queries.owners))
        prefix_sums = running_sum(max_scores[order])
        weak_limits = prefix_sums[queries.axes.starts] + _WEAK_SHARE * thresholds
        is_weak = np.empty(len(max_scores), bool)
        is_weak[order] = prefix_sums[1:] < queries.axes.each(weak_limits)
        essential = queries.where(~is_weak)
        shape = (len(thresholds), self._size)
        postings = self._lists.take(essential.axes.values)
        flat_indices = (
            postings.axes.each(essential.owners * self._size) + postings.axes.values
        )
        partial_scores, partial_squares = (
            np.bincount(
                flat_indices, postings.amounts.astype(float) * factor, np.prod(shape)
            ).reshape(shape)
            for factor in (postings.axes.each(essential.amounts), postings.amounts)
        )
        norm_bound = queries.where(is_weak).lengths()[:, None] * np.sqrt(
            self._squares - partial_squares
        )
        coordinate_bound = queries.axes.with_values(max_scores * is_weak).sums()[
            :, None
        ]
        return (
            partial_scores + np.minimum(norm_bound, coordinate_bound)
        ) * _TOLERANCE_FACTOR

    def _products(self, queries: Vectors, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query with its corresponding row."""
        flat_indices = queries.axes.values.astype(
            np.int64
        ) * self._size + queries.axes.each(rows)
        positions = np.minimum(
            np.searchsorted(self._cells, flat_indices), len(self._cells) - 1
        )
        values = self._lists.amounts[positions] * (
            self._cells[positions] == flat_indices
        )
        return queries.axes.with_values(queries.amounts * values).sums()
