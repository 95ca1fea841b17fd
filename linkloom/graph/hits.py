"""HITS hub and authority scores (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.graph.messaging import Direction, Graph, simplify_edges
from linkloom.scratch import checkpoint, materialize

# An iteration multiplies scores by at most the number of edges, so five cannot overflow a double.
_ITERATIONS_PER_SCALING = 5


def compute_hits(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``page_id``, ``hub`` and ``authority`` for every edge endpoint; each score sums to 1.

    Edges are deduplicated and self-loops ignored. Normalization commutes with summation, so it is
    applied only periodically, and the iterations in between run as one job.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    score_sum = expr("sum(value) AS value")
    with Graph(simplify_edges(edges)) as graph:
        hubs = graph.senders().selectExpr("page_id", "1D AS value")
        for iteration in range(1, iterations + 1):
            authorities = graph.send(hubs).groupBy("page_id").agg(score_sum)
            if iteration % _ITERATIONS_PER_SCALING == 0 or iteration == iterations:
                authorities = _normalize_scores(authorities)
            hubs = (
                graph.send(authorities, Direction.AGAINST)
                .groupBy("page_id")
                .agg(score_sum)
            )
        hub_scores = _normalize_scores(hubs).toDF("page_id", "hub")
        scores = hub_scores.join(
            authorities.toDF("page_id", "authority"), "page_id", "full"
        )
        return graph.hand_back(materialize(scores.fillna(0.0, ["hub", "authority"])))


def _normalize_scores(scores: DataFrame) -> DataFrame:
    checkpointed, stats = checkpoint(scores, total="nvl(sum(value), 1)")
    return checkpointed.withColumn("value", col("value") / stats["total"])
