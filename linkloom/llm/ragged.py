"""Variable-length rows stored in a flat array for vectorized NumPy operations."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> Self:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, running_sum(lengths))

    @classmethod
    def gather(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Self:
        """Gather slices of ``values`` into rows. Slices may overlap or leave gaps."""
        bounds = running_sum(lengths)
        indices = np.repeat(starts - bounds[:-1], lengths)
        indices += np.arange(bounds[-1])
        return cls(values[indices], bounds)

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> Self:
        """Build from an Arrow string or binary column, viewing each row's bytes as ``dtype``."""
        if not len(column):
            return cls.of_lengths(np.empty(0, dtype), [])
        binary = column.cast(pa.large_binary())
        array = (
            binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
        )
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: pa.ListArray) -> Self:
        """Build from a numeric Arrow list column. Null lists become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column containing each row's bytes."""
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_list(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self, per_row: np.ndarray) -> np.ndarray:
        """Broadcast one value per row to every element of that row."""
        return np.repeat(per_row, self.lengths)

    def row_of(self, indices: np.ndarray) -> np.ndarray:
        """Map flat indices into ``values`` to row indices."""
        return np.searchsorted(self.bounds, indices, side="right") - 1

    def with_values(self, values: np.ndarray) -> Self:
        """Return an array with new values and the same row boundaries."""
        return type(self)(values, self.bounds)

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        return self.gather(self.values, self.starts[rows], self.lengths[rows])

    def joined(self, bounds: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive ``bounds`` into one row."""
        return type(self)(self.values, self.bounds[bounds])

    def where(self, mask: np.ndarray) -> Self:
        """Filter each row to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def padded(self, counts: np.ndarray | int, value: int) -> Self:
        """Right-pad each row with ``counts`` copies of ``value``."""
        values = np.insert(self.values, np.repeat(self.bounds[1:], counts), value)
        return self.of_lengths(values, self.lengths + counts)

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans."""
        return np.diff(running_sum(self.values)[self.bounds])

    def is_change(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        mask = np.ones(len(self.values) + 1, bool)
        np.not_equal(self.values[1:], self.values[:-1], out=mask[1:-1])
        mask[self.bounds] = True
        return mask[:-1]

    def distinct(self) -> Self:
        """Return the distinct values of each row, in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for start, end in pairwise(self.bounds.tolist()):
            sorted_rows.values[start:end].sort()
        return sorted_rows.where(sorted_rows.is_change())


def running_sum(amounts: ArrayLike) -> np.ndarray:
    """Return the cumulative sum of ``amounts`` with a leading zero."""
    sums = np.zeros(len(amounts) + 1, np.int64)
    np.cumsum(amounts, dtype=np.int64, out=sums[1:])
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    single_row = RaggedArray.of_lengths(values, [len(values)])
    return np.append(np.flatnonzero(single_row.is_change()), len(values))


def batch_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Batch items into index ranges whose total size exceeds ``limit`` by at most the last item."""
    return list(pairwise(run_bounds(running_sum(sizes)[:-1] // limit).tolist()))
