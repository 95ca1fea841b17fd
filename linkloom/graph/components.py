"""Connected and strongly connected components, for paths of any length.

Both algorithms propagate the minimum pseudo-random page label along the edges and then repeat on a
much smaller graph at each level. A label is a 64-bit hash of the page id. That hash is a
permutation, so labels never collide, and chains of ascending ids are not a worst case.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.graph.messaging import (
    Direction,
    Graph,
    join_on_page_id,
    add_endpoint_labels,
)
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import checkpoint, materialize, measure, release
from linkloom.session import settings

_HOPS_PER_LEVEL = 5
_HOPS_BEFORE_SHORTCUTS = 16


def connected_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``component_id`` (lowest id) and ``component_size`` for ``pages`` and all endpoints.

    Edge direction is ignored. Each page takes the minimum label within a few hops, and pages with
    the same label are contracted into one node of the next level. This shrinks even a chain
    severalfold, so the number of levels is logarithmic.
    """
    levels, graph = [], Graph(edges, message_cost=2)
    for level in count():
        with graph:
            nodes = graph.senders(Direction.BOTH)
            state = nodes.selectExpr(
                "*", f"{_initial_label_sql(nodes, level)} AS label", "true AS changed"
            )
            for _ in range(_HOPS_PER_LEVEL):
                state, has_converged = _propagate_labels(graph, state, label="true")
                if has_converged:
                    break
            labelled = materialize(
                state.selectExpr("page_id", "label", f"{level} AS level")
            )
        levels.append(graph.hand_back(labelled))
        if has_converged:
            break
        previous_edges = graph.edges
        cut_edges = add_endpoint_labels(previous_edges, levels[-1], "label").where(
            "src_label <> dst_label"
        )
        contracted_edges = cut_edges.selectExpr(
            "src_label AS src", "dst_label AS dst"
        ).distinct()
        graph = Graph(contracted_edges, message_cost=2)
        release(previous_edges)
    release(graph.edges)
    labels = reduce(_inherit_labels, reversed(levels))
    groups = labels.selectExpr("page_id", "struct(level, label) AS label")
    return assign_group_ids(pages, groups).toDF(
        "page_id", "component_id", "component_size"
    )


def strongly_connected_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the groups of mutually reachable pages, for ``pages`` and all edge endpoints.

    Returns ``component_id``, ``component_size`` and ``is_trap``. A trap is a rank sink: a component
    with at least one internal edge and no outgoing edges.

    Each page gets its minimum upstream and downstream labels. If the two match, it shares a
    component with that label's page. Pages that differ in either label cannot share a component,
    so the edges between them are dropped and all remaining subgraphs are split again in parallel.
    """
    stored_edges = materialize(edges)
    resolved_by_level = []
    graph = Graph(stored_edges.select("src", "dst"), message_cost=2, is_stored=True)
    for level in count():
        with graph:
            labels, stats = measure(
                _compute_min_labels(graph, level), open="count_if(up <> down)"
            )
        labels = graph.hand_back(labels)
        resolved = labels.where("up = down")
        resolved_by_level.append(
            resolved.selectExpr("page_id", f"struct({level} AS level, up) AS label")
        )
        if not stats["open"]:
            break
        previous_edges = graph.edges
        labelled_edges = add_endpoint_labels(
            previous_edges, labels.where("up <> down"), "struct(up, down)"
        )
        graph = Graph(
            labelled_edges.where("src_label = dst_label AND src <> dst"), message_cost=2
        )
        release(previous_edges)
    release(graph.edges)
    all_page_ids = pages.select("page_id").union(
        stored_edges.selectExpr("stack(2, src, dst)")
    )
    members = materialize(
        assign_group_ids(
            all_page_ids.distinct(), reduce(DataFrame.union, resolved_by_level)
        )
    )
    edges_by_component = add_endpoint_labels(stored_edges, members, "group_id").groupBy(
        expr("src_label AS group_id")
    )
    trap_flags = edges_by_component.agg(
        expr("bool_and(src_label = dst_label) AS is_trap")
    )
    return skew_safe_join(members, trap_flags, "group_id", "left").selectExpr(
        "page_id",
        "group_id AS component_id",
        "group_size AS component_size",
        "is_trap IS TRUE AS is_trap",
    )


def assign_group_ids(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Group pages by ``label`` and return ``page_id``, ``group_id`` (lowest id) and ``group_size``.

    Each of ``pages`` without a label forms a singleton group.
    """
    groups = labels.groupBy("label").agg(
        expr("min(page_id) AS group_id"), expr("count(*) AS group_size")
    )
    members = skew_safe_join(labels, groups, "label").join(
        pages.select("page_id"), "page_id", "full"
    )
    return members.selectExpr(
        "page_id",
        "nvl(group_id, page_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )


def _initial_label_sql(nodes: DataFrame, level: int) -> str:
    """Build SQL for a page's initial label, giving the highest-``degree`` page the minimum.

    That label floods a wiki's giant component in a few hops, and is the only one that does.
    """
    pivot_id = nodes.selectExpr("nvl(max_by(page_id, degree), 0)").first()[0]
    return f"xxhash64({level}, page_id) ^ xxhash64({level}, {pivot_id}L) ^ shiftleft(1L, 63)"


def _propagate_labels(
    graph: Graph, state: DataFrame, **message_filters: str
) -> tuple[DataFrame, bool]:
    """Propagate changed labels one hop and return the new state and whether it has converged.

    Each keyword maps a label column to a SQL predicate selecting the messages that update it.
    """
    aggregations = [
        f"min(if({predicate}, {name}, NULL)) AS offered_{name}"
        for name, predicate in message_filters.items()
    ]
    min_labels = [
        f"least({name}, offered_{name}) AS {name}" for name in message_filters
    ]
    changed = " OR ".join(f"offered_{name} < {name}" for name in message_filters)
    messages = graph.send(state.where("changed"), Direction.BOTH)
    candidates = messages.groupBy("page_id").agg(*map(expr, aggregations))
    updated = join_on_page_id(state, candidates).selectExpr(
        "page_id", *min_labels, f"{changed} AS changed"
    )
    checkpointed, stats = checkpoint(updated, changed="count_if(changed)")
    return checkpointed, not stats["changed"]


def _inherit_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Assign each node of a level the final label of the node it was contracted into."""
    parent_labels = coarse.toDF("label", "final_label", "final_level")
    return skew_safe_join(fine, parent_labels, "label", "left").selectExpr(
        "page_id",
        "nvl(final_label, label) AS label",
        "nvl(final_level, level) AS level",
    )


def _compute_min_labels(graph: Graph, level: int) -> DataFrame:
    """Compute the minimum upstream (``up``) and downstream (``down``) label of each page.

    Pages with no incoming or no outgoing edges cannot be on a cycle and are excluded.
    """
    edges = graph.adopt(graph.edges)
    endpoints = edges.where("src <> dst").selectExpr(
        "stack(2, src, 1, dst, 0) (page_id, leaves)"
    )
    degrees = endpoints.groupBy("page_id").agg(
        expr("least(sum(leaves), sum(1 - leaves)) AS degree")
    )
    nodes, stats = checkpoint(degrees.where("degree > 0"), nodes="count(*)")
    initial_label = _initial_label_sql(nodes, level)
    state = nodes.selectExpr(
        "page_id",
        f"{initial_label} AS up",
        f"{initial_label} AS down",
        "true AS changed",
    )
    has_converged, hops = not stats["nodes"], 0
    while not has_converged:
        input_state = (
            _apply_pointer_jumping(state, initial_label)
            if hops >= _HOPS_BEFORE_SHORTCUTS
            else state
        )
        state, has_converged = _propagate_labels(
            graph, input_state, up="is_along", down="NOT is_along"
        )
        release(input_state)
        hops += 1
    return state.drop("changed")


def _apply_pointer_jumping(state: DataFrame, initial_label: str) -> DataFrame:
    """Replace each label with the current label of its origin page to shortcut long paths."""
    joined = state
    for label_col in ("up", "down"):
        origins = state.selectExpr(
            f"{initial_label} AS {label_col}", f"{label_col} AS further_{label_col}"
        )
        joined = skew_safe_join(joined, origins, label_col)
    changed = "changed OR further_up < up OR further_down < down AS changed"
    # Most pages share a label by now, and splitting that skewed join key needs adaptive execution.
    with settings(state.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
        return materialize(
            joined.selectExpr(
                "page_id", "further_up AS up", "further_down AS down", changed
            )
        )
