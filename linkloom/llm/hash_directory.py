"""The directory of an extendible hash index, which maps key ranges to buckets.

Keys are non-negative 63-bit hashes. The directory has one slot per key prefix, and a bucket covers
all slots that share a prefix up to its local depth. An overflowing bucket splits on the next bit;
if that would exceed the global depth, the directory doubles first.
"""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, shiftright

from linkloom.scratch import create_small_dataframe

KEY_BITS = 63
SLOTS_SCHEMA = "slot long, bucket int, bucket_depth int"

# Limits the size of the broadcast directory and of the load histogram collected to build it.
MAX_DEPTH = 20

# Extra prefix bits in the load histogram, beyond what uniformly distributed keys would need.
_SPARE_DEPTH = 3


class Bucket(NamedTuple):
    """The keys whose leading ``depth`` bits equal ``prefix``."""

    depth: int
    prefix: int


@dataclass(frozen=True)
class Directory:
    """A slot-to-bucket mapping in key order."""

    slots: tuple[Bucket, ...] = (Bucket(0, 0),)

    @classmethod
    def fitted(cls, loads: DataFrame, total: int, capacity: int) -> Self:
        """Build a directory by splitting buckets until none exceeds ``capacity``.

        ``loads`` has a ``load`` per ``key``, summing to ``total``. A single pass aggregates them
        into a fine-grained prefix histogram that determines all splits. A bucket remains over
        capacity only if it is a single histogram bin, due to one very large entry or ``MAX_DEPTH``.
        """
        histogram_depth = min(
            MAX_DEPTH, (total // capacity).bit_length() + _SPARE_DEPTH
        )
        histogram = dict(
            loads.groupBy(_key_prefix(histogram_depth)).sum("load").collect()
        )
        cumsum = [
            0,
            *accumulate(
                histogram.get(prefix, 0) for prefix in range(1 << histogram_depth)
            ),
        ]

        def should_split(bucket: Bucket) -> bool:
            shift = histogram_depth - bucket.depth
            load = cumsum[(bucket.prefix + 1) << shift] - cumsum[bucket.prefix << shift]
            return load > capacity and shift > 0

        directory = cls()
        while overflowing := set(filter(should_split, directory.buckets)):
            directory = directory.split(overflowing)
        return directory

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> list[Bucket]:
        return list(dict.fromkeys(self.slots))

    def split(self, overflowing: set[Bucket]) -> Self:
        """Return a new directory with each bucket in ``overflowing`` split in two."""
        slots, depth = self.slots, self.depth
        if any(bucket.depth == depth for bucket in overflowing):
            slots, depth = [bucket for bucket in slots for _ in range(2)], depth + 1

        def remap_slot(slot: int, old: Bucket) -> Bucket:
            new_depth = old.depth + 1
            return (
                Bucket(new_depth, slot >> (depth - new_depth))
                if old in overflowing
                else old
            )

        return type(self)(
            tuple(remap_slot(slot, old) for slot, old in enumerate(slots))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``slot``, ``bucket`` (numbered in key order) and ``bucket_depth``."""
        bucket_ids = {
            bucket: bucket_id for bucket_id, bucket in enumerate(self.buckets)
        }
        rows = (
            {"slot": slot, "bucket": bucket_ids[bucket], "bucket_depth": bucket.depth}
            for slot, bucket in enumerate(self.slots)
        )
        return create_small_dataframe(spark, rows, SLOTS_SCHEMA)


def assign_buckets(df: DataFrame, slots: DataFrame) -> DataFrame:
    """Add a ``bucket`` column by looking up each row's ``key`` in the directory table."""
    depth = slots.count().bit_length() - 1
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError("not the directory of a hash index")
    joined = df.withColumn("slot", _key_prefix(depth)).join(broadcast(slots), "slot")
    return joined.select(*df.columns, "bucket")


def _key_prefix(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)
