"""Connected components of linked documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import measure, release


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root vertex as ``dst``, with the minimum id of its component as ``src``.

    Edges must satisfy ``src < dst``. A vertex's parent is its smallest lower neighbor. Each
    iteration shortcuts parent edges to the grandparent and moves all other edges to the parents of
    their endpoints (Liu and Tarjan, 2019). Path lengths halve on each iteration, and the star
    graphs formed by duplicate clusters converge immediately.
    """
    checkpoint = edges.select("src", "dst")
    while True:
        parents = edges.groupBy("dst").agg(F.min("src").alias("parent"))
        src_parents = parents.toDF("src", "above")
        joined = skew_safe_join(
            skew_safe_join(edges, parents, "dst"), src_parents, "src", "left"
        )
        endpoints = "if(src = parent, dst, parent), nvl(above, src)"
        grouped = joined.groupBy(
            expr(f"least({endpoints}) AS low"), expr(f"greatest({endpoints}) AS high")
        )
        next_edges = grouped.agg(
            expr("bool_or(src <> parent OR above IS NOT NULL) AS changed")
        )
        previous_checkpoint = checkpoint
        checkpoint, metrics = measure(next_edges, changed="count_if(changed)")
        release(previous_checkpoint)
        edges = checkpoint.where("low < high").selectExpr("low AS src", "high AS dst")
        if not metrics["changed"]:
            return edges
