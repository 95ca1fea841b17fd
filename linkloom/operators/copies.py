"""Expansion of aggregated row counts back into duplicate rows."""

from pyspark.sql import DataFrame

_COPIES_PER_BATCH = 100_000


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop the ``copies`` column.

    Rows are exploded in batches to keep array sizes bounded for large counts.
    """
    batches = df.selectExpr(
        "*", f"explode(sequence(copies, 1, -{_COPIES_PER_BATCH})) AS copies_left"
    )
    replicated = batches.selectExpr(
        "*", f"explode(sequence(1, least(copies_left, {_COPIES_PER_BATCH})))"
    )
    return replicated.select(df.columns).drop("copies")
