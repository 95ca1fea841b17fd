"""Convert between edges and the per-page adjacency lists stored in rank snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import measure

MAX_SORTED_AT_ONCE = 250_000


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return ``page_id``, a ``score`` of 1.0 and ``links`` (comma-separated targets, ascending).

    Long lists are sorted and serialized in parallel by :func:`build_adjacency_chunks`, so the final
    task only concatenates the chunks. Each list is still one string and must fit in 2 GB. Ranking
    does not need these lists; they exist for exchanging snapshots as plain text. ``edges`` is read
    twice.
    """
    degrees = edges.groupBy("src").count().where(f"count > {MAX_SORTED_AT_ONCE}")
    high_degree_sources, stats = measure(degrees, edges="sum(count)")
    short_list_edges = (
        skew_safe_join(edges, high_degree_sources, "src", "left_anti")
        if stats["edges"]
        else edges
    )
    targets = "cast(sort_array(collect_list(dst)) AS array<string>)"
    adjacency_lists = short_list_edges.groupBy("src").agg(
        expr(f"array_join({targets}, ',') AS links")
    )
    if stats["edges"]:
        chunks = build_adjacency_chunks(
            skew_safe_join(edges, high_degree_sources, "src", "left_semi"),
            stats["edges"],
        )
        concatenated_links = expr(
            "array_join(sort_array(collect_list(struct(chunk, links))).links, ',')"
        )
        adjacency_lists = adjacency_lists.union(
            chunks.groupBy("src").agg(concatenated_links)
        )
    return adjacency_lists.selectExpr("src AS page_id", "1D AS score", "links")


def build_adjacency_chunks(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return ``src``, ``chunk`` and ``links`` for ascending ranges of each source's targets.

    Duplicate edges are counted before range partitioning and expanded only in the output string.
    """
    n_partitions = 1 + 2 * n_edges // MAX_SORTED_AT_ONCE
    partitioned = (
        edges.groupBy("src", "dst")
        .count()
        .repartitionByRange(n_partitions, "src", "dst")
    )
    links = expr("""
        trim(TRAILING ',' FROM array_join(transform(
            sort_array(collect_list(struct(dst, count))),
            target -> repeat(concat(string(target.dst), ','), int(target.count))), '')) AS links
    """)
    return (
        partitioned.withColumn("chunk", spark_partition_id())
        .groupBy("src", "chunk")
        .agg(links)
    )


def compute_contributions(state: DataFrame) -> DataFrame:
    """Explode adjacency lists into ``src``, ``dst``, ``out_degree`` and the undamped ``share``."""
    entries = state.selectExpr("*", "explode(split(nullif(links, ''), ',')) AS entry")
    return entries.selectExpr(
        "page_id AS src",
        "bigint(entry) AS dst",
        "out_degree",
        "score / out_degree AS share",
    )
