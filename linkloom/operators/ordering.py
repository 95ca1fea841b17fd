"""Top-k queries and global running totals that avoid sorting all rows in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr


def top_rows(df: DataFrame, k: int, by: str, tiebreaker: str) -> DataFrame:
    """Return the top ``k`` rows (``by`` desc, ``tiebreaker`` asc), with rank ``place`` first."""
    top_k = df.orderBy(expr(by).desc(), tiebreaker).limit(k)
    return top_k.selectExpr(
        f"row_number() OVER (ORDER BY {by} DESC, {tiebreaker}) AS place", "*"
    )


def top_per_group(
    df: DataFrame, group: str, k: int, by: str, tiebreaker: str
) -> DataFrame:
    """Return the top ``k`` rows per ``group``, ranked as in :func:`top_rows`, with ``place`` last.

    Spark optimizes this pattern into a per-task limit applied before the shuffle (for ``k`` up
    to 1,000 by default), so even a skewed group shuffles only ``k`` rows per task.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {group} ORDER BY {by} DESC, {tiebreaker}) AS place"
    return df.selectExpr("*", rank_sql).where(f"place <= {int(k)}")


def add_running_total(
    df: DataFrame, partition_column: str, order_by: str, amount: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount`` ordered by ``order_by``.

    ``partition_column`` identifies the row's range in the sort order, such as its partition or file
    after a sort. Ranges are summed in parallel, then offset by the total of the preceding ranges.
    Only those totals, one row per range, are moved to a single partition.
    """
    totals = df.groupBy(partition_column).agg(expr(f"sum({amount}) AS total"))
    offsets = totals.selectExpr(
        partition_column,
        f"sum(total) OVER (ORDER BY {partition_column}) - total AS before",
    )
    local_sum_sql = f"sum({amount}) OVER (PARTITION BY {partition_column} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    with_offsets = df.join(broadcast(offsets), partition_column)
    return with_offsets.selectExpr(
        *df.columns, f"before + {local_sum_sql} AS running_total"
    )
