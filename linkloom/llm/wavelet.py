"""Wavelet matrix that stores token ids as bit planes and supports queries without decoding.

Each plane holds one bit of every token's code, most significant bit first. Between planes, tokens
are stably partitioned with zeros before ones, so equal tokens end up contiguous. Rank maps a
position to the next plane and select maps it back to the previous one.
"""

from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np

from linkloom.llm.ragged import running_sum

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

# Reorder full planes in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """Packed bit vector with a cumulative popcount per 512-bit block for rank and select."""

    def __init__(self, packed: bytes, size: int):
        self.packed = packed
        padded = packed.ljust((size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._lines = np.frombuffer(padded, "<u8").reshape(-1, len(_WORD_STARTS))
        self._ones_before = running_sum(
            np.bitwise_count(self._lines).sum(axis=1, dtype=np.int64)
        )
        self.zeros = size - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._lines.view(np.uint8).ravel()[positions // 8] >> (positions % 8) & 1
            == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[np.clip(offsets[:, None] - _WORD_STARTS, 0, 64)]
        local_ranks = np.bitwise_count(self._lines[blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[blocks] + local_ranks

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` (zero-based) for each k in ``ranks``."""
        ones = self._ones_before[:-1]
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        matches = np.flatnonzero(_unpack_bits(self._lines[unique_blocks]) == bit)
        starts = np.searchsorted(matches, np.arange(len(unique_blocks)) * _BLOCK_BITS)
        return (
            blocks * _BLOCK_BITS
            + matches[starts[inverse] + ranks - block_ranks[blocks]] % _BLOCK_BITS
        )

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    """A sequence of ``size`` tokens, each encoded as its index in ``alphabet``.

    The alphabet lists the distinct ids by descending frequency. This minimizes the number of
    planes and keeps the high-order planes sparse, so they compress well.
    """

    def __init__(self, size: int, alphabet: np.ndarray, planes: Sequence[bytes]):
        self.size, self.alphabet = size, alphabet
        self.planes = [BitPlane(packed, size) for packed in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Build a wavelet matrix from a non-empty sequence of token ids."""
        counts = np.zeros(int(ids.max()) + 1, np.int64)
        for chunk in _stretches(len(ids)):
            counts += np.bincount(ids[chunk], minlength=len(counts))
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            zeros = [
                codes[chunk].compress(~bits[chunk]) for chunk in _stretches(len(ids))
            ]
            ones = [
                codes[chunk].compress(bits[chunk]) for chunk in _stretches(len(ids))
            ]
            np.concatenate(zeros + ones, out=codes)
        return cls(len(ids), alphabet.astype(ids.dtype), planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int, end: int) -> int:
        """Count the occurrences of ``token_id`` in ``[start, end)``."""
        return len(self._gathered(token_id, start, end))

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        leaf_range = self._gathered(token_id, 0, self.size)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane in reversed(self.planes if leaf_range else []):
            bit = positions[0] >= plane.zeros
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def to_array(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << shift
            bits = _unpack_bits(np.frombuffer(plane.packed, np.uint8))[: self.size]
            restored, offset = np.empty_like(codes), 0
            for mask in (~bits, bits):
                for chunk in _stretches(self.size):
                    indices = mask[chunk].nonzero()[0]
                    restored[chunk][indices] = codes[offset : offset + len(indices)]
                    offset += len(indices)
            codes = restored
        return self.alphabet[codes]

    def _gathered(self, token_id: int, start: int, end: int) -> range:
        """Return the leaf-level range of the occurrences of ``token_id`` in ``[start, end)``."""
        codes = np.flatnonzero(self.alphabet == token_id)
        if not len(codes):
            return range(0)
        bounds = np.clip([start, end], 0, self.size)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(codes[0] >> shift & 1, bounds)
        return range(*bounds)


def _stretches(size: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_SIZE) for start in range(0, size, _CHUNK_SIZE))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
