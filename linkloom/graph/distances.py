"""Click distances and reachability between pages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.graph.messaging import (
    Direction,
    Graph,
    simplify_edges,
    filter_edges_by_source,
)
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.sketches import estimate_distinct_count
from linkloom.scratch import checkpoint, materialize
from linkloom.session import settings

_HOPS_PER_LAYOUT = 16
# Maximum bytes of sketch buffers per task before falling back to sort-based aggregation.
_MAX_OPEN_SKETCH_BYTES = 256 * 1024 * 1024


def compute_click_depth(
    pages: DataFrame, edges: DataFrame, start_pages: DataFrame
) -> DataFrame:
    """Return each page's shortest distance (``depth``) from ``start_pages``, null if unreachable.

    Runs a breadth-first search with no depth limit, one job per hop. Edges into visited pages are
    pruned periodically, so long chains are searched on the remaining subgraph only.
    """
    frontier = materialize(start_pages.selectExpr("page_id", "0 AS depth"))
    depth_batches, depth = [frontier], 0
    while True:
        with Graph(edges) as graph:
            visited, is_finished = _expand_frontier(graph, frontier, depth)
        depth_batches.append(visited.where(f"depth > {depth}"))
        if is_finished:
            return pages.select("page_id").join(
                reduce(DataFrame.union, depth_batches), "page_id", "left"
            )
        depth += _HOPS_PER_LAYOUT
        frontier = visited.where(f"depth = {depth}")
        edges = skew_safe_join(
            graph.edges, visited.selectExpr("page_id AS dst"), "dst", "left_anti"
        )


def estimate_reach(
    pages: DataFrame, edges: DataFrame, clicks: int = 3, precision: int = 11
) -> DataFrame:
    """Estimate each page's ``reach``: the number of pages within ``clicks``, including itself.

    Each page holds a HyperLogLog sketch of its reachable set and merges in its targets' sketches
    once per click (Boldi, Rosa and Vigna, 2011). The cost is linear in the edges, and page pairs
    are never enumerated. The standard error is ``1.04 / sqrt(2 ** precision)``, 2.3% by default.
    All edges must end at one of ``pages``. Pages that link to each other are co-located in one
    task, which receives each sketch once however many of them need it.
    """
    if clicks < 1:
        raise ValueError("clicks must be at least 1")
    # Add self-loops so that each sketch retains the pages reached in earlier hops.
    edges_with_loops = simplify_edges(filter_edges_by_source(edges, pages)).union(
        pages.selectExpr("page_id", "page_id")
    )
    sketch_bytes = 2 ** int(precision)
    # Size tasks for the worst case of one sketch per edge, when no two pages share a target.
    graph = Graph(
        edges_with_loops, message_cost=max(8, sketch_bytes // 32), by_receiver=True
    )
    fallback_threshold = str(_MAX_OPEN_SKETCH_BYTES // max(sketch_bytes, 1024))
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": fallback_threshold
    }
    with graph, settings(graph.session, hash_agg_conf):
        initial_sketch = expr(f"hll_sketch_agg(sender, {int(precision)}) AS sketch")
        sketches = graph.paths(Direction.AGAINST).groupBy("page_id").agg(initial_sketch)
        for hop in range(1, clicks):
            # After one click a sketch is still a short list of hashes, which would not compress.
            messages = graph.send(
                sketches, Direction.AGAINST, ["sketch"] if hop > 1 else []
            )
            sketches = messages.groupBy("page_id").agg(
                expr("hll_union_agg(sketch) AS sketch")
            )
        estimates = materialize(
            sketches.select("page_id", estimate_distinct_count("sketch").alias("reach"))
        )
    return pages.select("page_id").join(graph.hand_back(estimates), "page_id")


def _expand_frontier(
    graph: Graph, frontier: DataFrame, depth: int
) -> tuple[DataFrame, bool]:
    """Run a batch of BFS hops from ``depth``; return page depths and whether the search is done.

    Pages track hops since their first visit (``age``), so every hop reuses the same compiled code.
    """
    visited = graph.adopt(frontier).selectExpr("page_id", "0 AS age")
    for hops in range(1, _HOPS_PER_LAYOUT + 1):
        neighbours = graph.send(visited.where("age = 0")).select("page_id")
        visits = visited.selectExpr("page_id", "age + 1 AS age").union(
            neighbours.selectExpr("*", "0")
        )
        first_visits = visits.groupBy("page_id").agg(expr("max(age) AS age"))
        visited, stats = checkpoint(first_visits, new="count_if(age = 0)")
        if not stats["new"]:
            break
    depths = materialize(
        visited.selectExpr("page_id", f"{depth + hops} - age AS depth")
    )
    return graph.hand_back(depths), not stats["new"]
