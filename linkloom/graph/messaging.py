"""Message passing for iterative graph algorithms: join per-page state onto the edges."""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from enum import Enum
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, lit, struct

from linkloom.functions.compression import huffman_compress, huffman_decompress
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import cached, checkpoint, materialize, measure, release
from linkloom.session import bind_to_session, create_child_session

# Below the minimum, task startup overhead outweighs the work. The maximum caps the work per task.
MIN_EDGES_PER_TASK = 60_000
MAX_EDGES_PER_TASK = 8_000_000
# Home buckets are hash-partitioned, so each task needs several for the load to balance.
_HOMES_PER_TASK = 16
# Approximate number of cluster seeds (``founder``) among a page's neighbours.
_FOUNDERS_IN_SIGHT = 4


class Direction(Enum):
    """Message direction, as the SQL expressions that map an edge to its sender and receiver."""

    ALONG = ("src AS sender", "dst AS page_id")
    AGAINST = ("dst AS sender", "src AS page_id")
    BOTH = ("stack(2, src, dst, true, dst, src, false) AS (sender, page_id, is_along)",)


class _EdgeLayout(NamedTuple):
    edges: DataFrame
    senders: DataFrame
    hubs: DataFrame | None
    routes: DataFrame | None = None


class Graph:
    """Edges partitioned once for repeated joins. Use as a context manager.

    The edges are materialized to shared storage, then partitioned by sender and cached. A step
    therefore shuffles only its partially aggregated messages, never the edges, and recovering from
    a lost executor takes one re-read. The edges of a hub (a page that would fill half a partition)
    are salted, and its state is replicated for each salt value.

    Iterations run in a child ``session`` so that other queries keep their configuration. It sizes
    shuffles to the graph and disables adaptive execution, since coalescing would break the
    partitioning. Pass materialized inputs through :meth:`adopt` and results through
    :meth:`hand_back`.
    """

    def __init__(
        self,
        edges: DataFrame,
        message_cost: int = 1,
        is_stored: bool = False,
        by_receiver: bool = False,
    ):
        """Materialize the edges if needed and create the child session.

        ``message_cost`` is the work per edge, relative to sending a single number.
        ``is_stored`` means the edges are already a Parquet table and need not be written again.
        ``by_receiver`` suits large values. It partitions edges by the receiver's home bucket (see
        :meth:`homes`), so a step shuffles a value once per bucket that needs it, not once per edge.
        """
        if is_stored:
            self.edges, self.size = edges, edges.count()
        else:
            self.edges, metrics = measure(edges.select("src", "dst"), size="count(*)")
            self.size = metrics["size"]
        self.partitions = self.tasks_for(message_cost)
        self._layouts: dict[Direction, _EdgeLayout] = {}
        self._cleanup = ExitStack()
        session_conf = {
            "spark.sql.shuffle.partitions": str(self.partitions),
            "spark.sql.adaptive.enabled": "false",
            # Size estimates are unreliable after a few steps, so disable optimizations that use them.
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
            # Ids compress poorly, and every step would pay to decode them.
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
            # These two make a long chain of identical steps cheap to plan and to compile.
            "spark.sql.constraintPropagation.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            # With its own class loader, each child session would recompile the same generated code.
            "spark.sql.artifact.isolation.enabled": "false",
        }
        self._uses_homes = by_receiver and self.size > MIN_EDGES_PER_TASK
        if self._uses_homes:
            # Let rows partitioned by home join on (home, sender) without a shuffle.
            session_conf["spark.sql.requireAllClusterKeysForCoPartition"] = "false"
        self.session = create_child_session(edges.sparkSession, session_conf)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()

    def tasks_for(self, message_cost: int) -> int:
        """Return the number of tasks for a step with the given cost per edge."""
        total_cost = self.size * message_cost
        cores = self.edges.sparkSession.sparkContext.defaultParallelism
        usable_cores = max(1, min(cores, math.ceil(total_cost / MIN_EDGES_PER_TASK)))
        return max(usable_cores, math.ceil(total_cost / MAX_EDGES_PER_TASK))

    def adopt(self, df: DataFrame) -> DataFrame:
        """Bind a materialized input to the graph's child session."""
        return bind_to_session(self.session, df)

    def hand_back(self, df: DataFrame) -> DataFrame:
        """Bind a materialized result to the session that the edges came from."""
        return bind_to_session(self.edges.sparkSession, df)

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the graph's context exits."""
        return self._cleanup.enter_context(cached(df))

    def senders(self, direction: Direction = Direction.ALONG) -> DataFrame:
        """Return ``page_id`` and ``degree`` for every page with an edge in ``direction``."""
        return self._layout(direction).senders

    def paths(self, direction: Direction = Direction.ALONG) -> DataFrame:
        """Return ``sender`` and the receiving ``page_id`` for every edge, without a payload."""
        return (
            self._layout(direction)
            .edges.select("sender", "page_id")
            .where("sender IS NOT NULL")
        )

    def send(
        self,
        state: DataFrame,
        direction: Direction = Direction.ALONG,
        compress_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return one message per edge whose sender has a row in ``state``, keyed by ``page_id``.

        A message has the ``sender``, the receiver as ``page_id`` and the other columns of the
        sender's state. With ``Direction.BOTH`` it also has the direction flag ``is_along``. The
        binary columns in ``compress_cols`` are compressed for the shuffle between home buckets.
        """
        edges, _, hubs, routes = self._layout(direction)
        values = state.withColumnRenamed("page_id", "sender")
        if routes is not None:
            return _deliver_messages(values, routes, edges, compress_cols)
        if hubs is None:
            return edges.join(values.hint("shuffle_hash"), "sender")
        return edges.join(
            _replicate_hub_values(values, hubs, "sender"), ["sender", "slice"]
        ).drop("slice")

    def receive(
        self, messages: DataFrame, state: DataFrame, spread_by: str
    ) -> DataFrame:
        """Join messages sent with ``Direction.BOTH`` to the ``state`` of their receiver.

        Messages to a hub are salted by the column ``spread_by``, so they can be partially
        aggregated across many tasks. A graph partitioned ``by_receiver`` does not salt them.

        The salt is added as ``slice``. Grouping by it and ``page_id`` needs no further shuffle.
        """
        hubs = self._layout(Direction.BOTH).hubs
        if hubs is None:
            return join_on_page_id(messages, state, "inner").withColumn("slice", lit(0))
        hubs = hubs.withColumnRenamed("sender", "page_id")
        salted_messages = messages.join(hubs, "page_id", "left").selectExpr(
            *messages.columns, f"pmod(xxhash64({spread_by}), nvl(slices, 1)) AS slice"
        )
        return salted_messages.join(
            _replicate_hub_values(state, hubs, "page_id"), ["page_id", "slice"]
        )

    def homes(self, tasks: int) -> DataFrame:
        """Return ``page_id``, ``degree`` and a ``home`` bucket that co-locates neighbouring pages.

        Cluster seeds are sampled, favouring low-degree pages. Each page takes the label of an
        adjacent seed, then the most frequent label among its neighbours. Clusters too large for
        one of ``tasks`` are split. Home buckets affect only data placement, never results.
        """
        pages = self.senders(Direction.BOTH)
        seed_priorities = pages.selectExpr(
            "page_id", "float(degree * abs(hash(page_id) / 2.1E9)) AS lot"
        )
        seed_messages = self.send(
            seed_priorities.where(f"lot < {_FOUNDERS_IN_SIGHT}"), Direction.BOTH
        )
        initial_labels = seed_messages.groupBy("page_id").agg(
            expr("min_by(sender, lot) AS founder")
        )
        label_counts = (
            self.send(initial_labels, Direction.BOTH)
            .groupBy("page_id", "founder")
            .count()
        )
        top_label = expr("max_by(founder, count + hash(founder) / 1E10) AS founder")
        labelled_pages = join_on_page_id(
            pages, label_counts.groupBy("page_id").agg(top_label)
        )
        assignments, _ = checkpoint(
            labelled_pages.withColumn("founder", expr("nvl(founder, page_id)"))
        )
        # Only a few clusters per task can be oversized, so the broadcast stays small.
        num_splits = expr(f"ceil(sum(degree) / {self._home_size(tasks)}) AS pieces")
        oversized_clusters = (
            assignments.groupBy("founder").agg(num_splits).where("pieces > 1")
        )
        split_expr = "pmod(xxhash64(page_id), nvl(pieces, 1))"
        bucket_expr = (
            f"pmod(hash(founder, {split_expr}), {_HOMES_PER_TASK * tasks}) AS home"
        )
        with_split_counts = assignments.join(
            broadcast(oversized_clusters), "founder", "left"
        )
        return with_split_counts.selectExpr("page_id", "degree", bucket_expr)

    def _home_size(self, tasks: int) -> int:
        """Return the maximum total degree of a cluster: a quarter of one task's share."""
        return max(MIN_EDGES_PER_TASK, 2 * self.size // tasks) // 4

    def _layout(self, direction: Direction) -> _EdgeLayout:
        if direction not in self._layouts:
            build_layout = self._lay_out_at_homes if self._uses_homes else self._lay_out
            self._layouts[direction] = build_layout(direction)
        return self._layouts[direction]

    def _lay_out_at_homes(self, direction: Direction) -> _EdgeLayout:
        """Partition edges by the receiver's home bucket.

        Edges to a hub use the sender's bucket, where their messages are partially aggregated.
        """
        with Graph(self.edges, message_cost=8, is_stored=True) as sender_graph:
            homes = sender_graph.homes(self.partitions)
            hub_threshold = sender_graph._home_size(self.partitions)
            hubs = broadcast(
                sender_graph.senders(Direction.BOTH).where(f"degree > {hub_threshold}")
            )
            hub_edges = sender_graph.send(homes, Direction.BOTH).join(
                hubs, "page_id", "left_semi"
            )
            non_hub_edges = sender_graph.send(
                homes.where(f"degree <= {hub_threshold}"), Direction.BOTH
            ).selectExpr(
                "home",
                "page_id AS sender",
                "sender AS page_id",
                "NOT is_along AS is_along",
            )
            bucketed_edges = non_hub_edges.union(
                hub_edges.select(non_hub_edges.columns)
            )
            if direction is not Direction.BOTH:
                bucketed_edges = bucketed_edges.where(
                    f"is_along = {direction is Direction.ALONG}"
                ).drop("is_along")
            materialized_edges = materialize(bucketed_edges)
        self._cleanup.callback(release, materialized_edges)
        edges = self.hold(self.adopt(materialized_edges).repartition("home"))
        routes, _ = checkpoint(
            edges.groupBy("home", "sender").count().repartition("sender")
        )
        senders = routes.groupBy(expr("sender AS page_id")).agg(
            expr("sum(count) AS degree")
        )
        return _EdgeLayout(edges, senders, None, routes.drop("count"))

    def _lay_out(self, direction: Direction) -> _EdgeLayout:
        edges = self.adopt(
            self.edges.selectExpr(*direction.value, "_metadata.row_index position")
        )
        degrees = edges.groupBy(expr("sender AS page_id")).agg(
            expr("count(*) AS degree")
        )
        senders, degree_stats = checkpoint(
            degrees, most="nvl(max(degree), 0)", all="nvl(sum(degree), 0)"
        )
        hub_threshold = (
            max(MIN_EDGES_PER_TASK, math.ceil(degree_stats["all"] / self.partitions))
            // 2
        )
        hubs, partition_keys = None, ["sender"]
        if degree_stats["most"] > hub_threshold:
            # Safe to broadcast: each hub fills half a partition, so there are at most two per partition.
            salt_count_expr = f"bigint(ceil(8 * degree / {hub_threshold})) AS slices"
            skewed_senders = senders.where(f"degree > {hub_threshold}").selectExpr(
                "page_id AS sender", salt_count_expr
            )
            hubs = broadcast(skewed_senders)
            partition_keys = ["sender", "slice"]
            with_salt_counts = edges.join(hubs, "sender", "left")
            edges = with_salt_counts.selectExpr(
                "*", "pmod(xxhash64(position), nvl(slices, 1)) AS slice"
            )
        partitioned_edges = edges.drop("position", "slices").repartition(
            *partition_keys
        )
        return _EdgeLayout(
            self.hold(partitioned_edges.sortWithinPartitions("sender")), senders, hubs
        )


def _deliver_messages(
    values: DataFrame, routes: DataFrame, edges: DataFrame, compress_cols: Sequence[str]
) -> DataFrame:
    """Replicate each sender's values to its buckets in ``routes``, then join them to its edges."""
    join_keys = ["home", "sender"]
    payloads = values.withColumns(
        {name: huffman_compress(name) for name in compress_cols}
    ).hint("shuffle_hash")
    replicated = (
        routes.join(payloads, "sender").repartition("home").hint("shuffle_hash")
    )
    if not compress_cols:
        return edges.join(replicated, join_keys).drop("home")
    # Join the receivers before decompressing, or Spark would reshuffle the decompressed values.
    receivers = collect_list(struct(*edges.drop(*join_keys).columns)).alias("receivers")
    with_receivers = edges.groupBy(join_keys).agg(receivers).join(replicated, join_keys)
    decompressed = with_receivers.withColumns(
        {name: huffman_decompress(name) for name in compress_cols}
    )
    return decompressed.selectExpr(*values.columns, "inline(receivers)")


def _replicate_hub_values(values: DataFrame, hubs: DataFrame, key: str) -> DataFrame:
    """Add the salt column ``slice``, replicating each hub's row once per salt value."""
    salt_expr = "explode(sequence(0, nvl(slices, 1) - 1)) AS slice"
    replicated = values.join(hubs, key, "left").selectExpr(*values.columns, salt_expr)
    return replicated.hint("shuffle_hash")


def join_on_page_id(
    pages: DataFrame, values: DataFrame, how: str = "left"
) -> DataFrame:
    """Hash join two DataFrames with unique ``page_id`` within a graph's context, avoiding a sort."""
    return pages.join(values.hint("shuffle_hash"), "page_id", how)


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges."""
    return edges.where("src <> dst").distinct()


def filter_edges_by_source(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the edges whose source is in ``pages``."""
    return skew_safe_join(edges, pages.selectExpr("page_id AS src"), "src", "left_semi")


def add_endpoint_labels(edges: DataFrame, pages: DataFrame, label: str) -> DataFrame:
    """Return the edges between ``pages``, adding ``label`` as ``src_label`` and ``dst_label``."""
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges,
            pages.selectExpr(f"page_id AS {endpoint}", f"{label} AS {endpoint}_label"),
            endpoint,
        )
    return edges
