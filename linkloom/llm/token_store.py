"""Storage for a tokenized corpus as compressed shards that can be searched without decoding.

A store is a directory with one Zstandard-compressed Parquet file per shard, named in document
order. Each file has a single row of whole documents: their ids, their lengths, and their tokens as
a wavelet matrix. One task writes each id range, recording the range as ``part`` and its token
count in earlier shards as ``tokens_before``. Corpus positions are derived from these columns.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit

from linkloom.llm.corpus import (
    estimate_task_count,
    select_texts,
    total_bytes,
    deduplicate_by_doc_id,
)
from linkloom.llm.ragged import RaggedArray, batch_ranges_by_size, running_sum
from linkloom.llm.tasks import (
    Columns,
    map_batches,
    sanitize_utf8_texts,
    split_text_batches,
)
from linkloom.llm.tokenizing import TOKEN_ID_DTYPE, token_ids
from linkloom.llm.wavelet import WaveletMatrix
from linkloom.operators.joins import sized

SHARD_TOKENS = 8 * 1024 * 1024

_TEXT_BYTES_PER_TOKEN = 3
_TOKENS_PER_BATCH = 512 * 1024

_SHARD_SCHEMA = """
    part long, tokens_before long, n_tokens long, first_doc_id long,
    doc_ids array<long>, doc_lengths array<long>, alphabet array<long>, planes array<binary>
"""


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize all documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null ids are dropped and rows are deduplicated
    by id. A shard ends with the document that brings it to ``shard_tokens``, so documents never
    span shards. ``path`` must not exist. Spark commits the files, so failed tasks leave no output.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    n_partitions = estimate_task_count(
        texts, total_bytes(texts), shard_tokens * _TEXT_BYTES_PER_TOKEN
    )
    sorted_texts = texts.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id")
    build_shards = partial(_shards, tokenizer_file, end_id, shard_tokens)
    shards = map_batches(sanitize_utf8_texts(sorted_texts), build_shards, _SHARD_SCHEMA)
    options = {"maxRecordsPerFile": "1", "parquet.enable.dictionary": "false"}
    shards.write.options(**options).parquet(path, compression="zstd")
    return TokenStore(docs.sparkSession, path)


class _Shard(NamedTuple):
    """A loaded shard with its start position in the corpus and its document boundaries."""

    start: int
    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    tokens: WaveletMatrix

    def locate(self, indices: np.ndarray) -> Columns:
        rows = np.searchsorted(self.doc_bounds, indices, side="right") - 1
        offsets = indices - self.doc_bounds[rows]
        return {
            "position": self.start + indices,
            "doc_id": self.doc_ids[rows],
            "offset": offsets,
        }


class TokenStore:
    """Reader for a token store.

    ``position`` is a token's index in the corpus; ``offset`` is its index in its document.
    """

    def __init__(self, spark: SparkSession, path: str):
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # One row per task that wrote the store.
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_starts = part_sizes.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size AS part_start"
        )
        joined = shards.join(sized(part_starts), "part")
        self._shards = joined.selectExpr("*", "part_start + tokens_before AS start")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document.

        ``token_ids`` is a binary column of little-endian 32-bit integers.
        """

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            ids = RaggedArray(shard.tokens.to_array(), shard.doc_bounds)
            for start, end in batch_ranges_by_size(ids.lengths, _TOKENS_PER_BATCH):
                bounds = ids.bounds[start : end + 1]
                batch = RaggedArray(
                    ids.values[bounds[0] : bounds[-1]], bounds - bounds[0]
                )
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard.start + bounds[:-1],
                    "n_tokens": batch.lengths,
                    "token_ids": batch.to_binary(),
                }

        return _scan_shards(
            self._shards,
            read_shard,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token_id`` for ``[start, end)``."""

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            local_end = min(end - shard.start, shard.tokens.size)
            for batch_start in range(
                max(start - shard.start, 0), local_end, _TOKENS_PER_BATCH
            ):
                indices = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_end)
                )
                yield {
                    **shard.locate(indices),
                    "token_id": shard.tokens.access(indices),
                }

        schema = "position long, doc_id long, offset long, token_id long"
        return _scan_shards(self._overlapping(start, end), read_shard, schema)

    def counts(
        self, query_ids: Sequence[int], start: int = 0, end: int = 2**63 - 1
    ) -> DataFrame:
        """Return ``token_id`` and ``n_occurrences`` for ``query_ids`` found in ``[start, end)``."""
        ids = sorted(set(query_ids))

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            counts = [
                shard.tokens.count(token_id, start - shard.start, end - shard.start)
                for token_id in ids
            ]
            yield {"token_id": ids, "found": counts}

        shard_counts = _scan_shards(
            self._overlapping(start, end), read_shard, "token_id long, found long"
        )
        grouped = shard_counts.where("found > 0").groupBy("token_id")
        return grouped.agg(F.sum("found").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` for every occurrence of ``token_id``."""

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            yield shard.locate(shard.tokens.occurrences(token_id))

        matching_shards = self._shards.where(array_contains("alphabet", token_id))
        return _scan_shards(
            matching_shards, read_shard, "position long, doc_id long, offset long"
        )

    def _overlapping(self, start: int, end: int) -> DataFrame:
        """Return shards overlapping ``[start, end)``, filtering by id to enable file skipping."""
        overlapping = self._shards.where(
            f"start < {int(end)} AND start + n_tokens > {int(start)}"
        )
        min_id, max_id = overlapping.selectExpr(
            "min(first_doc_id)", "max(first_doc_id)"
        ).first()
        return self._shards.where(col("first_doc_id").between(lit(min_id), lit(max_id)))


def _scan_shards(
    shards: DataFrame, read_shard: Callable[[_Shard], Iterator[Columns]], schema: str
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, size, doc_ids, lengths, alphabet, planes in zip(*batch.columns):
                ids = alphabet.values.to_numpy().astype(TOKEN_ID_DTYPE)
                tokens = WaveletMatrix(size.as_py(), ids, planes.as_py())
                bounds = running_sum(lengths.values.to_numpy())
                yield from read_shard(
                    _Shard(start.as_py(), doc_ids.values.to_numpy(), bounds, tokens)
                )

    projected = shards.select(
        "start", "n_tokens", "doc_ids", "doc_lengths", "alphabet", "planes"
    )
    return map_batches(projected, process_partition, schema)


def _shards(
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the shard rows for one sorted partition, using its first ``doc_id`` as ``part``."""
    encoded_batches = (
        (batch["doc_id"].to_numpy(), token_ids(batch["text"], tokenizer_file, end_id))
        for batch in split_text_batches(batches)
    )
    part, tokens_before = None, 0
    for doc_ids, lengths, ids in _group_into_shards(encoded_batches, shard_tokens):
        part = doc_ids[0] if part is None else part
        tokens = WaveletMatrix.of(ids)
        row = {
            "part": part,
            "tokens_before": tokens_before,
            "n_tokens": tokens.size,
            "first_doc_id": doc_ids[0],
            "doc_ids": doc_ids,
            "doc_lengths": lengths,
            "alphabet": tokens.alphabet.astype(np.int64),
            "planes": [plane.packed for plane in tokens.planes],
        }
        yield {name: [value] for name, value in row.items()}
        tokens_before += tokens.size


def _group_into_shards(
    encoded_batches: Iterator[tuple[np.ndarray, RaggedArray]], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each shard."""
    buffer, remaining_tokens = [], shard_tokens

    def flush() -> list[np.ndarray]:
        columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
        buffer.clear()
        return columns

    for doc_ids, ids in encoded_batches:
        start = 0
        while start < len(ids):
            end = min(
                np.searchsorted(ids.bounds, ids.bounds[start] + remaining_tokens),
                len(ids),
            )
            values = ids.values[ids.bounds[start] : ids.bounds[end]]
            buffer.append((doc_ids[start:end].copy(), ids.lengths[start:end], values))
            start = end
            remaining_tokens = remaining_tokens - len(values)
            if remaining_tokens <= 0:
                yield flush()
                remaining_tokens = shard_tokens
    if buffer:
        yield flush()
