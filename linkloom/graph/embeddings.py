"""Page embeddings that place pages from the same graph neighbourhood close together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from linkloom.graph.messaging import (
    Direction,
    Graph,
    simplify_edges,
    filter_edges_by_source,
)
from linkloom.scratch import measure


def compute_link_embeddings(
    pages: DataFrame,
    edges: DataFrame,
    dimensions: int = 32,
    hops: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``page_id`` and a unit-length ``embedding`` for each page; compare by dot product.

    Each page starts with a random vector, which is averaged with its neighbours' ``hops`` times,
    ignoring edge direction. This is a random projection of the page's random-walk distribution
    (Chen et al., 2019), using one aggregation per hop and generating no walks. Vectors are centred
    to remove global effects such as the influence of the front page. An isolated page keeps its
    random vector and so resembles no other. All edges must end at one of ``pages``.
    """
    axes = [f"axis_{index}" for index in range(dimensions)]
    edges_with_loops = simplify_edges(filter_edges_by_source(edges, pages)).union(
        pages.selectExpr("page_id", "page_id")
    )
    # Size tasks for the worst case of one vector per edge, when no two pages share a neighbour.
    with Graph(
        edges_with_loops, message_cost=4 + dimensions // 2, by_receiver=True
    ) as graph:
        initial_vector = [
            f"xxhash64({seed}, '{axis}', sender) / 9.3E18 AS {axis}" for axis in axes
        ]
        nodes = graph.senders(Direction.BOTH).withColumn("sender", col("page_id"))
        vectors = nodes.selectExpr("page_id", "degree", *initial_vector)
        # Derive initial vectors from the sender id on the receiving side to avoid shuffling them.
        messages = graph.paths(Direction.BOTH).selectExpr("page_id", *initial_vector)
        aggregations = [
            count("*").alias("degree"),
            *(F.sum(axis).alias(axis) for axis in axes),
        ]
        means = [f"{axis} / degree AS {axis}" for axis in axes]
        for _ in range(hops):
            sums = messages.groupBy("page_id").agg(*aggregations)
            vectors = sums.selectExpr("page_id", "degree", *means)
            messages = graph.send(vectors, Direction.BOTH)
        weighted_means = {
            axis: f"nvl(sum({axis} * degree) / sum(degree), 0)" for axis in axes
        }
        vectors, centroid = measure(vectors, **weighted_means)
    centred = array([col(axis) - centroid[axis] for axis in axes])
    l2_norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x)) AS length"
    unit_vector = "transform(vector, x -> float(round(if(length > 1E-12, x / length, 0), 6))) AS embedding"
    with_norms = (
        graph.hand_back(vectors).withColumn("vector", centred).selectExpr("*", l2_norm)
    )
    return with_norms.selectExpr("page_id", unit_vector)
