"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from linkloom.scratch import measure

# Spark's broadcast threshold allows for estimation error, so a measured size can use a higher one.
_MEASURED_SIZE_ALLOWANCE = 8
_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def skew_safe_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup ``table`` with one or a few rows per key.

    A table known to be small is broadcast. Otherwise both sides are shuffled, and adaptive query
    execution (AQE) splits skewed partitions across tasks. AQE only does so when both sides come
    directly from a shuffle, which is not true of a table already grouped by the join key.
    ``greatest(key, key)`` equals the key, but the optimizer treats it as a different expression, so
    joining on it forces dedicated shuffles regardless of upstream or downstream grouping.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"looked_up_{key}" for key in join_keys}
    condition = " AND ".join(
        f"greatest({a}, {a}) = greatest({b}, {b})" for a, b in key_aliases.items()
    )
    joined = df.join(table.withColumnsRenamed(key_aliases), expr(condition), how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*key_aliases.values())
    )


def sized(table: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is small enough.

    Without the hint, Spark only learns that a derived table is small after shuffling the large
    side. The limit is a multiple of ``spark.sql.autoBroadcastJoinThreshold``, 80 MB by default.
    ``otherwise`` is the join hint to use when the table exceeds the limit.
    """
    string_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(16 * len(table.columns)), *string_sizes])
    materialized, metrics = measure(table, size=f"nvl(sum({row_bytes}), 0)")
    limit = (
        _MEASURED_SIZE_ALLOWANCE
        * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    if metrics["size"] <= min(limit, _MAX_BROADCAST_BYTES):
        return broadcast(materialized)
    return materialized.hint(otherwise) if otherwise else materialized


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. Use only to choose between safe plans."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
