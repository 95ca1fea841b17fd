"""Substring deduplication: remove passages that already occur in an earlier document.

Duplicates are found by iteratively doubling the window length. A window can only repeat if both
halves do, so each pass counts windows across the corpus and keeps the runs of repeated ones. Only
those runs are extended to twice the length, using their hashes rather than the text. The search
stops when no candidates remain or the full window length is reached, since any longer duplicate
is a run of full windows.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    col,
    flatten,
    lit,
    nvl,
    regexp_extract_all,
    rtrim,
    size,
    struct,
    when,
    zip_with,
)

from linkloom.functions.arrays import let
from linkloom.llm.corpus import (
    WHITE_SPACE,
    estimate_task_count,
    select_texts,
    total_bytes,
    deduplicate_by_doc_id,
)
from linkloom.llm.pooling import BLOCK_BYTES, PartialAggregate, pool
from linkloom.llm.ragged import RaggedArray, run_bounds
from linkloom.llm.tasks import Columns
from linkloom.llm.words import split_words, extend_window_hashes
from linkloom.scratch import materialize, measure, release, create_small_dataframe

_STRETCHES = "doc_id long, start int, hashes binary"
_SPANS = "doc_id long, spans array<struct<start: int, end: int>>"


def find_repeated_spans(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 16,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents that repeat passages from earlier ones.

    A word is in a span if it is part of ``window`` consecutive words that also occur in a document
    with a smaller id. Words must match exactly, ignoring the ASCII whitespace between them. Spans
    are zero-based, half-open word ranges that are sorted and neither overlap nor touch. Repeats
    within one document are ignored, and texts that are null, empty or shorter than ``window`` have
    no spans. Rows with a null id are dropped, and duplicate ids count once.

    Counting starts with windows of ``first_length`` words, as many shorter ones repeat by chance.
    ``first_length`` and ``block_bytes`` only affect performance. Full windows must match on two
    63-bit hashes.
    """
    return _find_spans(
        select_texts(deduplicate_by_doc_id(docs)), window, first_length, block_bytes
    )


def cut_repeats(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 16,
    count_as: str | None = None,
    length_in: str | None = None,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document's ``text``.

    Texts without repeats, including nulls, are unchanged. In the others, every remaining word
    except the last keeps its trailing whitespace; a fully removed text becomes an empty string.
    ``count_as`` names an output column for the number of removed words. If ``length_in`` names a
    column of ``docs``, it is updated with the character count of each modified text.
    """
    unique_docs = deduplicate_by_doc_id(docs)
    doc_spans = _find_spans(
        select_texts(unique_docs), window, first_length, BLOCK_BYTES
    )
    # Use a shuffle hash join: spans grow with the corpus but are much smaller than the texts.
    nested_docs = unique_docs.select("doc_id", struct("*").alias("row"))
    joined = nested_docs.join(doc_spans.hint("shuffle_hash"), "doc_id", "left")
    spans = col("spans")
    columns = {name: col("row")[name] for name in unique_docs.columns}
    text = columns["text"]
    columns["text"] = when(spans.isNull(), text).otherwise(col("kept"))
    if length_in in columns:
        length = F.length("kept").cast(unique_docs.schema[length_in].dataType)
        columns[length_in] = when(spans.isNull(), columns[length_in]).otherwise(length)
    if count_as:
        n_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + span.end - span.start
        )
        columns[count_as] = nvl(n_removed, lit(0)).cast("long")
    result = joined.withColumn(
        "kept", when(spans.isNotNull(), _words_outside_spans(text, spans))
    )
    return result.select(*(column.alias(name) for name, column in columns.items()))


def _find_spans(
    texts: DataFrame, window: int, first_length: int, block_bytes: int
) -> DataFrame:
    if window < 1 or first_length < 1:
        raise ValueError("a window needs at least one word")
    candidates, n_bytes = texts, total_bytes(texts)
    length, target = 1, first_length
    while target < window and n_bytes:
        n_blocks = estimate_task_count(candidates, n_bytes, block_bytes)
        agg_fn = partial(_count_windows, length, target, window)
        repeats = pool(candidates, n_blocks, agg_fn, _STRETCHES, short_keys=True)
        next_candidates, metrics = measure(
            repeats, n_bytes="nvl(sum(length(hashes) + 64L), 0)"
        )
        release(candidates)
        candidates = next_candidates
        n_bytes = metrics["n_bytes"]
        length, target = target, 2 * target
    if n_bytes:
        agg_fn = partial(_find_first_occurrences, length, window)
        spans = pool(
            candidates,
            estimate_task_count(candidates, 2 * n_bytes, block_bytes),
            agg_fn,
            _SPANS,
            np.minimum,
        )
    else:
        spans = create_small_dataframe(texts.sparkSession, [], _SPANS)
    result = materialize(spans)
    release(candidates)
    return result


class _Windows(NamedTuple):
    """Runs of consecutive windows, each with a document id, starting word offset and hashes."""

    doc_ids: np.ndarray
    starts: np.ndarray
    hashes: RaggedArray

    @classmethod
    def read(cls, block: pa.Table, length: int, target: int) -> "_Windows":
        """Build windows of ``target`` words from texts or from runs of shorter windows."""
        if "text" in block.column_names:
            starts = np.zeros(len(block), np.int64)
            hashes = split_words(block["text"].combine_chunks()).hashes()
        else:
            starts = block["start"].to_numpy()
            hashes = RaggedArray.from_binary(block["hashes"], np.uint64)
        return cls(
            block["doc_id"].to_numpy(),
            starts,
            extend_window_hashes(hashes, length, target),
        )

    def stretches(self, mask: np.ndarray, at_least: int) -> "_Windows":
        """Return the runs of ``at_least`` or more consecutive windows where ``mask`` is true."""
        run_starts = np.flatnonzero(self.hashes.with_values(mask).is_change())
        lengths = np.diff(run_starts, append=len(mask))
        is_selected = mask[run_starts] & (lengths >= at_least)
        run_starts = run_starts[is_selected]
        lengths = lengths[is_selected]
        rows = self.hashes.row_of(run_starts)
        return _Windows(
            self.doc_ids[rows],
            self.starts[rows] + run_starts - self.hashes.starts[rows],
            RaggedArray.gather(self.hashes.values, run_starts, lengths),
        )


def _count_windows(
    length: int, target: int, window: int, block: pa.Table
) -> PartialAggregate:
    """Count windows for one pass, keeping runs of repeats long enough to contain a full window."""
    windows = _Windows.read(block, length, target)

    def keep_repeats(counts: np.ndarray) -> Columns:
        runs = windows.stretches(counts > 1, at_least=window - target + 1)
        return {
            "doc_id": runs.doc_ids,
            "start": runs.starts,
            "hashes": runs.hashes.to_binary(),
        }

    keys = windows.hashes.values
    return PartialAggregate(keys, np.broadcast_to(np.int64(1), len(keys)), keep_repeats)


def _find_first_occurrences(
    length: int, window: int, block: pa.Table
) -> PartialAggregate:
    """Find full windows that also occur under a smaller id and merge them into spans (final pass).

    Hash collisions are expected among billions of windows, so each window is also looked up by a
    second hash built from different sub-windows.
    """
    shorter = _Windows.read(block, length, length)
    windows = shorter._replace(
        hashes=extend_window_hashes(shorter.hashes, length, window)
    )
    swapped = shorter.hashes.values.byteswap()
    mid_length = (length + window) // 2
    mid_hashes = extend_window_hashes(
        shorter.hashes.with_values(swapped), length, mid_length
    )
    keys = np.concatenate(
        [
            windows.hashes.values,
            extend_window_hashes(mid_hashes, mid_length, window).values,
        ]
    )
    window_doc_ids = windows.hashes.each(windows.doc_ids)

    def merge_spans(min_doc_ids: np.ndarray) -> Columns:
        runs = windows.stretches(
            (min_doc_ids.reshape(2, -1) < window_doc_ids).all(axis=0), at_least=1
        )
        order = np.lexsort((runs.starts, runs.doc_ids))
        doc_ids = runs.doc_ids[order]
        starts = runs.starts[order]
        ends = starts + runs.hashes.lengths[order] + window - 1
        is_start = np.ones(len(order), bool)
        is_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
        is_end = np.roll(is_start, -1)
        spans = pa.StructArray.from_arrays(
            [starts[is_start], ends[is_end]], ["start", "end"]
        )
        bounds = run_bounds(doc_ids[is_start])
        return {
            "doc_id": doc_ids[is_start][bounds[:-1]],
            "spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
        }

    return PartialAggregate(keys, np.tile(window_doc_ids, 2), merge_spans)


def _words_outside_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with the words in ``spans`` removed."""

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(words))
        gaps = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(gaps), "")

    words = regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]++[{WHITE_SPACE}]*+"), 0)
    return rtrim(let(words, remove_spans), lit(" \t\n\v\f\r"))
