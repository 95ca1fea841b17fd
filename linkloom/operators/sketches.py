"""Approximate statistics over the link table, using fixed-size, mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union, lit

from linkloom.functions.text import normalize_title
from linkloom.operators.links import filter_main_links


def estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate the distinct count from a HyperLogLog sketch, independent of insertion order.

    An unmerged sketch's estimate depends on insertion order, so it is first merged with itself.
    """
    return hll_sketch_estimate(hll_union(sketch_column, sketch_column))


def estimate_distinct_linkers(links: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the number of distinct source pages (``linkers``) per normalized target ``title``.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, 1.1% by default, and small counts
    are practically exact.
    """
    sketch = expr(f"hll_sketch_agg(from_id, {int(precision)}) AS sketch")
    title_sketches = (
        filter_main_links(links).groupBy(normalize_title().alias("title")).agg(sketch)
    )
    return title_sketches.select(
        "title", estimate_distinct_count("sketch").alias("linkers")
    )


def find_heavy_hitters(links: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return titles with at least ``min_share`` of main-namespace links, and estimated ``n_links``.

    All titles at or above ``min_share`` are reported, and none below half of it. A frequent-items
    sketch of capacity ``m`` has an error of at most ``3.5 / m`` of the row count. It is sized to
    keep the error under a quarter of ``min_share``, and the cutoff is three quarters of it. The
    links are scanned once and not shuffled: each task emits one sketch, and the sketches are
    merged in two levels.
    """
    capacity = math.ceil(16 / min_share)
    titles = links.where("ns = 0 AND title <> ''").select(
        normalize_title().alias("title"),
        expr("spark_partition_id() div 256 AS task_group"),
    )
    sketches = titles.groupBy("task_group").agg(
        expr(f"approx_top_k_accumulate(title, {capacity}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        expr("sum(total) AS total"),
    )
    candidates = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    )
    heavy_hitters = candidates.where(f"count >= {0.75 * min_share}D * total")
    return heavy_hitters.selectExpr("item AS title", "count AS n_links")
