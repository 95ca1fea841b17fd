"""Corpus-wide aggregation by shingle or window, without shuffling one row per key.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its values by
key and sends its distinct keys, sorted and delta-encoded, to the reducers that own their ranges.
Reducers merge the partial aggregates and respond in request order, so responses carry no keys and
positions are never shuffled. A key costs two or three bytes, and even a hot key that appears in
every document is sent only once per block.

With very many blocks, an all-to-all exchange would produce tiny messages. Keys are then routed to
their reducer over several hops and re-aggregated at each, which bounds the fan-in of every task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkloom.llm.corpus import assign_block
from linkloom.llm.ragged import run_bounds, running_sum
from linkloom.llm.tasks import Columns, map_cogroups, map_groups

# About a million words, which take roughly 100 MB as arrays.
BLOCK_BYTES = 8 * 1024 * 1024

# With a million keys per reducer, about 1% of truncated keys collide.
_SHORT_KEY_BITS_PER_OWNER = 26

# A task processes several blocks, provided each core still gets the minimum number of tasks.
_MAX_BLOCKS_PER_TASK = 32
_MIN_TASKS_PER_CORE = 16

_QUESTIONS = "block int, sender int, size int, keys binary, amounts binary"
_ANSWERS = "block int, sender int, size int, amounts binary"


class PartialAggregate(NamedTuple):
    """A block's uint64 ``keys``, their ``amounts``, and a callback that receives global totals."""

    keys: np.ndarray
    amounts: np.ndarray
    finish: Callable[[np.ndarray], Columns]


def pool(
    df: DataFrame,
    n_blocks: int,
    aggregate_block: Callable[[pa.Table], PartialAggregate],
    schema: str,
    combine: np.ufunc = np.add,
    short_keys: bool = False,
    max_fan_out: int = 1024,
) -> DataFrame:
    """Aggregate by key across all blocks of ``df``, and finalize each block with the totals.

    Rows with the same ``doc_id`` share a block. ``aggregate_block`` is called twice per block and
    must return the same keys regardless of row order. ``short_keys`` truncates keys to reduce
    shuffle size at the cost of occasional collisions; equal keys always get equal totals.
    """
    hops = next(hops for hops in count(1) if max_fan_out**hops >= n_blocks)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= n_blocks)
    n_blocks = fan_out**hops
    key_bits = (
        min(63, n_blocks.bit_length() + _SHORT_KEY_BITS_PER_OWNER) if short_keys else 63
    )
    route = _ShuffleRoute(fan_out, hops, key_bits, combine)
    min_tasks = _MIN_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(n_blocks, max(min_tasks, -(-n_blocks // _MAX_BLOCKS_PER_TASK)))

    partitioned = df.select("*", assign_block(n_blocks, "doc_id")).repartitionById(
        n_partitions, "block"
    )
    stages = [(partitioned, aggregate_block, schema)]
    for hop in range(hops):
        stage_input, read_fn, _ = stages[-1]
        requests = map_groups(
            stage_input, "block", partial(route.ask, hop, read_fn), _QUESTIONS
        )
        stages.append(
            (requests.repartitionById(n_partitions, "block"), route.hear, _ANSWERS)
        )
    responses = map_groups(stages.pop()[0], "block", route.settle, _ANSWERS)
    for stage_input, read_fn, output_schema in reversed(stages):
        shuffled = responses.repartitionById(n_partitions, "block")
        responses = map_cogroups(
            stage_input,
            shuffled,
            "block",
            partial(route.conclude, read_fn),
            output_schema,
        )
    return responses


@dataclass(frozen=True)
class _ShuffleRoute:
    """Multi-hop routing over base-``fan_out`` block ids. Each hop matches one reducer id digit."""

    fan_out: int
    hops: int
    key_bits: int
    combine: np.ufunc

    def ask(
        self, hop: int, read_fn: Callable[[pa.Table], PartialAggregate], table: pa.Table
    ) -> Columns:
        """Build a block's requests for the next hop, one per key range."""
        block = table["block"][0].as_py()
        keys, amounts, _ = self._combined(read_fn(table))
        stride = self.fan_out ** (self.hops - 1 - hop)
        keys_per_reducer = -(-(1 << self.key_bits) // self.fan_out**self.hops)
        digits = (keys // (keys_per_reducer * stride) % self.fan_out).astype(np.int64)
        bounds = run_bounds(digits)
        ranges = [slice(*ends) for ends in pairwise(bounds)]
        return {
            "block": block
            + (digits[bounds[:-1]] - block // stride % self.fan_out) * stride,
            "sender": [block] * len(ranges),
            "size": np.diff(bounds),
            "keys": [
                _encode_byte_planes(np.diff(keys[part], prepend=np.uint64(0)))
                for part in ranges
            ],
            "amounts": [_encode_byte_planes(amounts[part]) for part in ranges],
        }

    def hear(self, requests: pa.Table) -> PartialAggregate:
        """Decode requests into a partial aggregate whose callback responds to each sender."""

        def build_responses(totals: np.ndarray) -> Columns:
            bounds = running_sum(requests["size"].to_numpy())
            return {
                "block": requests["sender"],
                "sender": requests["block"],
                "size": requests["size"],
                "amounts": [
                    _encode_byte_planes(totals[start:end])
                    for start, end in pairwise(bounds)
                ],
            }

        keys = np.concatenate(
            [np.cumsum(deltas) for deltas in _decode_byte_planes(requests, "keys")]
        )
        amounts = np.concatenate(_decode_byte_planes(requests, "amounts")).view(
            np.int64
        )
        return PartialAggregate(keys << (64 - self.key_bits), amounts, build_responses)

    def settle(self, requests: pa.Table) -> Columns:
        """Compute final totals from all requests for a reducer's keys, and build the responses."""
        partial_agg = self.hear(requests)
        _, totals, scatter = self._combined(partial_agg)
        return partial_agg.finish(scatter(totals))

    def conclude(
        self,
        read_fn: Callable[[pa.Table], PartialAggregate],
        table: pa.Table,
        responses: pa.Table,
    ) -> Columns:
        """Finalize a block using the responses to its requests."""
        partial_agg = read_fn(table)
        return partial_agg.finish(self._totals(partial_agg, responses))

    def _totals(self, partial_agg: PartialAggregate, responses: pa.Table) -> np.ndarray:
        """Decode the totals in ``responses`` and align them with ``partial_agg.keys``."""
        scatter = self._combined(partial_agg)[-1]
        parts = (
            _decode_byte_planes(responses.sort_by("sender"), "amounts")
            if len(responses)
            else []
        )
        return scatter(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))

    def _combined(
        self, partial_agg: PartialAggregate
    ) -> tuple[np.ndarray, np.ndarray, Callable]:
        """Reduce the amounts by key.

        Return the sorted distinct keys, their aggregated amounts, and a function that scatters
        per-key totals back to the input order.
        """
        keys = partial_agg.keys >> (64 - self.key_bits)
        order = np.argsort(keys)
        keys = keys[order]
        bounds = run_bounds(keys)

        def scatter(totals: np.ndarray) -> np.ndarray:
            result = np.empty(len(order), np.int64)
            result[order] = np.repeat(totals, np.diff(bounds))
            return result

        return (
            keys[bounds[:-1]],
            self.combine.reduceat(partial_agg.amounts[order], bounds[:-1]),
            scatter,
        )


def _encode_byte_planes(values: np.ndarray) -> bytes:
    """Encode as byte planes, lowest first, to compress well. All-zero high planes are omitted."""
    width = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _decode_byte_planes(messages: pa.Table, column: str) -> list[np.ndarray]:
    decoded = []
    for encoded, size in zip(
        messages[column].to_pylist(), messages["size"].to_pylist()
    ):
        value_bytes = np.zeros((size, 8), np.uint8)
        for byte_index, plane in enumerate(
            np.frombuffer(encoded, np.uint8).reshape(-1, size)
        ):
            value_bytes[:, byte_index] = plane
        decoded.append(value_bytes.view(np.uint64).ravel())
    return decoded
