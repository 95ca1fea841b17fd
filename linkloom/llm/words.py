"""Dictionary encoding of the words in a text batch, so each distinct word is processed once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.ragged import RaggedArray

# UTF-8 encodings of all whitespace characters.
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_ASCII_SPACES = [space[0] for space in _SPACES if len(space) == 1]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: a vocabulary of distinct words and each text's indices into it."""

    vocabulary: pa.Array
    codes: RaggedArray

    def mapped(self, word_values: np.ndarray) -> RaggedArray:
        """Replace every word in each text with its value in ``word_values``."""
        return self.codes.with_values(word_values[self.codes.values])

    def spelled(self, word_values: RaggedArray) -> RaggedArray:
        """Replace every word with its row in ``word_values`` and flatten the result per text."""
        return word_values.take(self.codes.values).joined(self.codes.bounds)

    def hashes(self) -> RaggedArray:
        """Return the 64-bit hash of every word in each text."""
        words = to_python_list(self.vocabulary.cast(pa.large_binary()))
        return self.mapped(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )


def to_python_list(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list, much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def dictionary_encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode texts given as lists of words. Null lists are treated as empty."""
    words = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return EncodedWords(
        words.dictionary, RaggedArray.of_lengths(words.indices.to_numpy(), lengths)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return dictionary_encode_words(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def split_before(texts: pa.Array, separators: str) -> EncodedWords:
    """Split texts before each of the ASCII ``separators``, unless it follows whitespace.

    The split is lossless: each word keeps its leading whitespace.
    """
    raw = RaggedArray.from_binary(texts)
    is_boundary = np.zeros(len(raw.values) + 1, bool)
    for separator in separators.encode():
        is_boundary[:-1] |= raw.values == separator
    candidates = np.flatnonzero(is_boundary)
    prev_byte, prev2_byte = (
        raw.values.take(candidates - lag, mode="clip").astype(int) for lag in (1, 2)
    )
    is_boundary[candidates[np.isin(prev_byte, _ASCII_SPACES)]] = False
    is_boundary[
        candidates[np.isin(prev2_byte << 8 | prev_byte, _MULTIBYTE_SPACE_SUFFIXES)]
    ] = False
    is_boundary[raw.bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = RaggedArray(raw.values, word_bounds).to_binary().cast(pa.string())
    text_bounds = pa.array(np.searchsorted(word_bounds, raw.bounds), pa.int32())
    return dictionary_encode_words(pa.ListArray.from_arrays(text_bounds, words))


def extend_window_hashes(
    hashes: RaggedArray, length: int, target_length: int
) -> RaggedArray:
    """Extend each row's sliding-window hashes from ``length`` words to ``target_length`` words.

    Each step doubles the window by combining the hashes of its two halves, which may overlap in
    the final step.
    """
    values = hashes.values
    counts = np.maximum(hashes.lengths - (target_length - length), 0)
    while length < target_length:
        step = min(length, target_length - length)
        values = values[:-step] * _GOLDEN_RATIO_64 + values[step:]
        values ^= values >> 32
        values *= _MIX_MULTIPLIER
        values ^= values >> 29
        length += step
    return RaggedArray.gather(values, hashes.starts, counts)


class WordCache:
    """LFU cache of per-word ``compute`` results, limited to ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        max_bytes: int = 32 * 1024 * 1024,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results = compute([])
        self._uses = np.zeros(0, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing cache misses. ``words`` must be distinct."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._results = pa.concat_arrays(
            [self._results, self._compute(to_python_list(misses))]
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        self._uses[cache_indices] += 1
        results = self._results.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._forget_half()
        return results

    def _forget_half(self) -> None:
        top_indices = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._results = self._words.take(top_indices), self._results.take(
            top_indices
        )
        self._uses = self._uses[top_indices] // 2
