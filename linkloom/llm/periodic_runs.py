"""Detect consecutively repeated word sequences, as in looping output, spam or broken crawls.

A run with period ``q`` contains a dyadic block of about ``q`` words that recurs ``q`` words later.
For each block, a suffix index is queried for occurrences in neighboring windows of the same width.
These form an arithmetic progression, which gives at most three candidate periods, and each
candidate is extended in both directions (Kociumaka et al., 2015). A text of ``n`` words needs
``O(n)`` memory and at most ``log n`` sorts regardless of its content. No shuffle is required.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.ragged import RaggedArray
from linkloom.llm.suffix_index import SuffixIndex
from linkloom.llm.tasks import Columns, transform_texts, map_texts
from linkloom.llm.words import split_words

_RUNS_SCHEMA = """
    n_words long, runs array<struct<start long, length long, period long>>, n_dropped long,
    collapsed string
"""
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods.

    Words are split on ASCII whitespace and compared exactly. A run's period is the smallest shift
    at which all its words match. Runs are maximal: no adjacent word extends them.
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError("a run needs a word, and at least three repeats")

    @property
    def first_level(self) -> int:
        """The highest level at which every run contains a block before its last period."""
        return (
            self.min_words - self.min_words // self.min_repeats + 1
        ).bit_length() - 2

    def windows(self, level: int) -> range:
        """Return the block-relative start offsets of the windows covering this level's periods."""
        width = 1 << level
        min_period, period_limit = (
            math.ceil((n * width - 1) / (self.min_repeats - 1)) for n in (2, 4)
        )
        return range(
            1 if level == self.first_level else min_period, period_limit, width
        )


def detect_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` text for each row.

    Runs have ``start``, ``length`` and ``period`` in words, may overlap, and are sorted by start
    and then period. Words after the first period of any run are dropped along with their leading
    whitespace. Null texts are treated as empty, and rows with null or duplicate ids are kept.
    """
    return map_texts(docs, partial(_analyze_runs, rule), _RUNS_SCHEMA)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse the runs in each text, preserving all rows and columns. Null texts stay null."""
    return transform_texts(docs, partial(_collapse_texts, rule))


def find_runs(words: RaggedArray, rule: RunRule) -> np.ndarray:
    """Return all runs in encoded texts as a sorted 4 x N array of row, start, length and period."""
    sentinel = int(words.values.max(initial=0)) + 1
    padded = words.padded(1, sentinel)
    # Give each text a disjoint alphabet so that duplicates across texts add no work.
    symbols = padded.each(np.arange(len(padded)) * (sentinel + 1)) + padded.values
    index = SuffixIndex(symbols, rule.first_level)
    runs = [np.empty((3, 0), np.int64)]
    for level in range(rule.first_level, index.levels - 1):
        blocks, periods = np.hstack(
            [np.empty((2, 0), np.int64), *_iter_candidates(index, rule, level)]
        )
        starts, ends = index.extend(blocks, periods)
        is_run = ends - starts >= np.maximum(rule.min_words, rule.min_repeats * periods)
        runs.append(
            _keep_smallest_periods(
                np.array([starts, ends - starts, periods])[:, is_run]
            )
        )
    starts, lengths, periods = _keep_smallest_periods(np.hstack(runs))
    rows = padded.row_of(starts)
    return np.array([rows, starts - padded.starts[rows], lengths, periods])


def _iter_candidates(
    index: SuffixIndex, rule: RunRule, level: int
) -> Iterator[np.ndarray]:
    """Yield blocks and candidate periods, including the period of every run at this level."""
    width = 1 << level
    blocks = index.repeated_blocks(level)
    for window_offset in rule.windows(level):
        first, second = index.occurrences(level, blocks, blocks + window_offset)
        window_ends = np.minimum(blocks + window_offset + width, index.size)
        is_dense = (second < window_ends) & (2 * (second - first) <= width)
        yield np.array([blocks, first - blocks])[:, first < window_ends]
        yield np.array([blocks, second - blocks])[:, (second < window_ends) & ~is_dense]
        # In the dense case, the block and its occurrences lie in two spans whose period is the
        # progression's step. A longer period must align either their starts or their ends.
        dense_blocks = blocks[is_dense]
        steps = (second - first)[is_dense]
        for block_bound, match_bound in zip(
            index.extend(dense_blocks, steps), index.extend(first[is_dense], steps)
        ):
            in_window = (match_bound - block_bound >= window_offset) & (
                dense_blocks + match_bound - block_bound < window_ends[is_dense]
            )
            yield np.array([dense_blocks, match_bound - block_bound])[:, in_window]


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Sort and deduplicate runs by start and length, keeping the smallest period.

    Among runs with the same start, a longer run has a larger period.
    """
    sorted_runs = runs[:, np.lexsort(runs[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:2], prepend=-1).any(axis=0)]


def _analyze_runs(rule: RunRule, texts: pa.Array) -> Columns:
    words = split_words(texts).codes
    rows, starts, lengths, periods = find_runs(words, rule)
    flat_starts = words.starts[rows] + starts
    size = len(words.values) + 1
    start_counts, end_counts = (
        np.bincount(flat_starts + offset, minlength=size)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts) == 0
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    bounds = pa.array(np.searchsorted(rows, np.arange(len(words) + 1)), pa.int32())
    return {
        "n_words": words.lengths,
        "runs": pa.ListArray.from_arrays(bounds, runs),
        "n_dropped": words.with_values(~keep_mask[:-1]).sums(),
        "collapsed": _keep_words(RaggedArray.from_binary(texts), keep_mask)
        .to_binary()
        .cast(pa.string()),
    }


def _collapse_texts(rule: RunRule, texts: pa.Array) -> pa.Array:
    analysis = _analyze_runs(rule, texts)
    return pc.if_else(analysis["n_dropped"] > 0, analysis["collapsed"], None)


def _keep_words(texts: RaggedArray, keep_mask: np.ndarray) -> RaggedArray:
    """Filter words, along with their leading whitespace, by ``keep_mask``.

    The mask has one entry per word, plus one for the whitespace after the last word.
    """
    is_space = _IS_SPACE[texts.values]
    is_boundary = np.append(is_space, True)
    is_boundary[texts.bounds] = True
    word_ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    byte_mask = np.repeat(
        keep_mask, np.diff(word_ends, prepend=0, append=len(is_space))
    )
    dropped_before = np.searchsorted(np.flatnonzero(~byte_mask), texts.bounds)
    return RaggedArray(texts.values[byte_mask], texts.bounds - dropped_before)
