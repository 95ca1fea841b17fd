"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces when each attends only to itself. Pieces are packed longest first.
Among the sequences where a piece fits all three limits, it is assigned to the one left with the
smallest weighted norm of residual capacity.

Pieces are hash-partitioned into blocks of a few thousand that are packed in parallel. This wastes
about half a sequence per block, and the result does not depend on the input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr

from linkloom.llm.corpus import (
    assign_block,
    select_texts,
    total_bytes,
    deduplicate_by_doc_id,
)
from linkloom.llm.ragged import RaggedArray, running_sum
from linkloom.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    sanitize_utf8_texts,
    split_text_batches,
)
from linkloom.llm.tokenizing import token_ids

BLOCK_BYTES = 32 * 1024 * 1024

# Per-document overhead added when sizing blocks, to limit the number of pieces in a block.
_BYTES_PER_DOCUMENT = 512

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """The three per-sequence limits and their ``weights`` in the best-fit score.

    ``documents`` defaults to one per token, and ``attention`` to the cost of a single piece that
    fills the sequence, so by default only the token limit is binding.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive, and weights must not be negative"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return (
            self.tokens,
            self.tokens if self.documents is None else self.documents,
            attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        tokens, _, attention = self.limits
        return min(tokens, math.isqrt(attention))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    with_ids: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document, append the EOS token ``end_id``, and assign its pieces to sequences.

    Only documents exceeding the maximum piece length are split. Each row has ``doc_id``, ``piece``
    (zero-based), ``start`` in the document, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in the sequence. ``with_ids`` adds ``token_ids`` as packed little-endian 32-bit
    integers; otherwise only the packing plan is returned and no tokens are shuffled.

    A null or empty text yields a piece containing only ``end_id``. Rows with a null id are dropped
    and the rest are deduplicated by id. Pieces of equal length are packed in id order, and ties
    between sequences go to the one opened first.
    """
    texts = select_texts(deduplicate_by_doc_id(docs))
    n_blocks = max(1, math.ceil(total_bytes(texts, _BYTES_PER_DOCUMENT) / block_bytes))
    split_fn = partial(
        _tokenize_and_split, tokenizer_file, end_id, capacity.longest_piece
    )
    pieces = map_batches(sanitize_utf8_texts(texts), split_fn, _PIECES_SCHEMA)
    metadata_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    payload_cols = ["token_ids"] if with_ids else []
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids"))
    with_blocks = checksummed.select(
        *metadata_cols, *payload_cols, assign_block(n_blocks, "doc_id", "piece")
    )
    schema = f"{with_blocks.schema.toNullable().toDDL()}, sequence_id long, offset long"
    pack_fn = partial(_pack_block, capacity)
    packed = map_groups(
        with_blocks.repartitionById(n_blocks, "block"), "block", pack_fn, schema
    )
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``doc_ids``, ``lengths`` and ``token_ids``.

    Pieces are concatenated in offset order without deduplication. Empty input yields no sequences.
    """
    pieces_expr = (
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(expr(pieces_expr))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return the sequence index and offset of each."""
    limits = np.array(capacity.limits, np.float64)
    scale = np.array(capacity.weights) / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2.0])
    free = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for piece, demand in enumerate(demands):
        candidates = (free[0, :n_open] >= demand[0]).nonzero()[0]
        residual = free.take(candidates, axis=1) - demand[:, None]
        fits = residual.min(axis=0) >= 0
        target = (
            candidates[np.where(fits, scale @ residual**2, np.inf).argmin()]
            if fits.any()
            else n_open
        )
        n_open = max(n_open, target + 1)
        sequence_indices[piece], offsets[piece] = (
            target,
            capacity.tokens - free[0, target],
        )
        free[:, target] -= demand
    return sequence_indices, offsets


def _tokenize_and_split(
    tokenizer_file: str, end_id: int, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        ids = token_ids(batch["text"], tokenizer_file, end_id)
        piece_counts = -(-ids.lengths // longest)
        rows = np.repeat(np.arange(len(ids)), piece_counts)
        piece_indices = np.arange(len(rows)) - running_sum(piece_counts)[rows]
        lengths = np.minimum(ids.lengths[rows] - piece_indices * longest, longest)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "piece": piece_indices,
            "start": piece_indices * longest,
            "length": lengths,
            "token_ids": RaggedArray.of_lengths(ids.values, lengths).to_binary(),
        }


def _pack_block(capacity: SequenceCapacity, pieces: pa.Table) -> Columns:
    lengths = pieces["length"].to_numpy()
    order = np.lexsort(
        (pieces["piece"].to_numpy(), pieces["doc_id"].to_numpy(), -lengths)
    )
    sequence_indices, offsets = (
        values[np.argsort(order)] for values in pack_best_fit(lengths[order], capacity)
    )
    return {
        **dict(zip(pieces.column_names, pieces.columns)),
        "sequence_id": (pieces["block"][0].as_py() << 32) + sequence_indices,
        "offset": offsets,
    }
