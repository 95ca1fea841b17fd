"""Pair each document with the next one by id, without sorting the corpus in a single partition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from linkloom.llm.corpus import estimate_task_count, total_bytes

_RANGE_BYTES = 16 * 1024 * 1024

# Caps the list of range start ids, which is collected to the driver and sent to every task.
_MAX_RANGES = 100_000


def with_next_text(
    texts: DataFrame, range_bytes: int = _RANGE_BYTES, **derived: Column
) -> DataFrame:
    """Add ``next_text`` to texts with unique ids, wrapping around from the last id to the first.

    Each ``derived`` column is computed once, after the shuffle, and also added as ``next_NAME``.
    Texts are shuffled once, into id range partitions assigned by binary search. The first document
    of each range is also replicated to the end of the previous range, flagged by ``guest = 1``.
    """
    n_ranges = min(
        _MAX_RANGES, estimate_task_count(texts, total_bytes(texts), range_bytes)
    )
    ranges = texts.select("doc_id").repartitionByRange(n_ranges, "doc_id")
    min_ids = ranges.groupBy(spark_partition_id()).agg(F.min("doc_id").alias("first"))
    bounds = sorted(row.first for row in min_ids.collect()) or [0]
    starts = from_json(lit(str(bounds)), "array<long>")
    doc_id = col("doc_id")
    partition_id = aggregate(
        lit([1 << power for power in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        lambda idx, step: when(get(starts, idx + step) <= doc_id, idx + step).otherwise(
            idx
        ),
    )
    assigned = texts.withColumn("home", partition_id)
    is_first = get(starts, col("home")) == doc_id
    replicated = assigned.withColumn(
        "guest", explode(sequence(lit(0), is_first.cast("int")))
    )
    keyed = replicated.withColumn("part", expr(f"pmod(home - guest, {len(bounds)})"))
    names = ["text", *derived]
    window_spec = "PARTITION BY part ORDER BY guest, doc_id"
    lead_cols = {
        f"next_{name}": expr(f"lead({name}) OVER ({window_spec})") for name in names
    }
    paired = (
        keyed.repartitionById(len(bounds), "part")
        .withColumns(derived)
        .withColumns(lead_cols)
    )
    return paired.where("guest = 0").select("doc_id", *names, *lead_cols)
