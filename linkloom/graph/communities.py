"""Community detection: find densely linked groups of pages to suggest as topics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.graph.components import assign_group_ids
from linkloom.graph.messaging import (
    Direction,
    Graph,
    join_on_page_id,
    simplify_edges,
    filter_edges_by_source,
)
from linkloom.scratch import checkpoint, measure, release

# Gains below this tolerance, measured in links, are treated as rounding errors.
_NO_GAIN = 1e-6
# Bounds on the fraction of pages that may move per pass. At the lower bound, no single move helps.
_MOST_MOVERS = 0.8
_NO_MOVERS = 1e-15
# Cost model for an incremental pass: the approximate cost of pulling a neighbour's label relative
# to pushing it, and the overhead of the extra stages, measured in messages.
_COST_OF_ASKING = 2
_MIN_MESSAGES_SAVED = 1_000_000

_log = logging.getLogger(__name__)


def detect_communities(
    pages: DataFrame, edges: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Return ``community_id`` (lowest member id) and ``community_size`` for each of ``pages``.

    Uses label propagation that maximises modularity (Barber and Clark, 2009) over the undirected
    links from ``pages``. A page moves to the neighbouring community where its link count most
    exceeds the expected count, which keeps a universally linked front page from collapsing the
    wiki into one community. A higher ``resolution`` gives smaller communities.

    Simultaneous moves can cancel each other's gains. A pass that does not raise modularity is
    therefore rolled back and retried with fewer pages, down to the one with the highest gain. The
    search ends only when no page gains by moving. The result is deterministic.

    Once most pages have converged, passes are incremental and follow only the links of pages that
    moved or might gain by moving. They find the same moves as a full pass.
    """
    links = filter_edges_by_source(edges, pages)
    undirected_edges = links.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    with Graph(simplify_edges(undirected_edges), message_cost=4) as graph:
        chance = resolution / max(2 * graph.size, 1)
        state, best_stats = _evaluate_moves(graph, _init_labels(graph), chance)
        move_fraction, iteration = _MOST_MOVERS, 0
        while best_stats["restless"] and move_fraction > _NO_MOVERS:
            iteration += 1
            is_sampled = f"pmod(xxhash64({iteration}, page_id), {2**60}) < {int(move_fraction * 2**60)}"
            label = expr(
                f"if({is_sampled} OR page_id = {best_stats['keenest']}L, wanted, label)"
            )
            moved = state.withColumn("previous", col("label")).withColumn(
                "label", label
            )
            messages_saved = (
                2 * graph.size - _COST_OF_ASKING * best_stats["unsettled_ends"]
            )
            evaluate = (
                _evaluate_moves_incrementally
                if chance >= 0 and messages_saved > _MIN_MESSAGES_SAVED
                else _evaluate_moves
            )
            trial_state, trial_stats = evaluate(graph, moved, chance)
            if trial_stats["surplus"] > best_stats["surplus"]:
                release(state)
                state, best_stats, move_fraction = (
                    trial_state,
                    trial_stats,
                    min(2 * move_fraction, _MOST_MOVERS),
                )
            else:
                release(trial_state)
                move_fraction /= 4
            _log.info(
                "pass %d: %d pages would still move", iteration, best_stats["restless"]
            )
    release(graph.edges)
    labels = graph.hand_back(state).select("page_id", "label")
    return assign_group_ids(pages, labels).toDF(
        "page_id", "community_id", "community_size"
    )


def _init_labels(graph: Graph) -> DataFrame:
    """Label each page with its lowest-degree neighbour, using only lower ids to prevent swaps."""
    pages = graph.senders(Direction.BOTH)
    lower_neighbours = (
        graph.send(pages, Direction.BOTH).where("sender < page_id").groupBy("page_id")
    )
    seed_labels = lower_neighbours.agg(
        expr("min_by(sender, degree + xxhash64(sender) / 1E20) AS followed")
    )
    return join_on_page_id(pages, seed_labels).selectExpr(
        *pages.columns, "nvl(followed, page_id) AS label"
    )


def _with_volumes(state: DataFrame, n_salts: int) -> DataFrame:
    """Add ``volume``, the total degree of a page's community, salting labels to avoid skew."""
    salted = state.selectExpr("*", f"pmod(hash(page_id), {n_salts}) AS salt")
    volume = expr("sum(sum(degree)) OVER (PARTITION BY label) AS volume")
    volumes = salted.groupBy("label", "salt").agg(volume)
    return checkpoint(salted.join(volumes, ["label", "salt"]).repartition("page_id"))[0]


def _evaluate_moves(
    graph: Graph, labels: DataFrame, chance: float
) -> tuple[DataFrame, dict]:
    """Compute each page's preferred community (``wanted``) and the statistics for this pass.

    ``chance`` is the expected number of links between two edge endpoints. The statistics include
    the number of pages that would move (``restless``), the page with the highest gain
    (``keenest``) and the excess of intra-community endpoints over the expected count
    (``surplus``), which equals modularity times the number of endpoints.
    """
    state = _with_volumes(labels.select("page_id", "degree", "label"), graph.partitions)
    candidates = graph.send(
        state.selectExpr("page_id", "label AS offer", "volume"), Direction.BOTH
    )
    return _select_moves(
        join_on_page_id(
            state, _select_best_communities(graph, candidates, state, chance)
        ),
        chance,
    )


def _evaluate_moves_incrementally(
    graph: Graph, moved: DataFrame, chance: float
) -> tuple[DataFrame, dict]:
    """Update the result of :func:`_evaluate_moves` after some pages left their ``previous`` label.

    Moved pages notify their neighbours, which keeps ``inside`` exact and ``rival`` an upper bound.
    Neighbour labels are recounted only for pages that moved or might gain under that bound.
    """
    prior_state = moved.select(
        "page_id", "degree", "label", "previous", "inside", "rival"
    )
    state = _with_volumes(prior_state, graph.partitions)
    label_changes = state.where("label <> previous").selectExpr(
        "page_id", "previous", "label AS next"
    )
    messages = graph.send(label_changes, Direction.BOTH)
    received = graph.receive(
        messages, state.select("page_id", "label"), spread_by="sender"
    )
    deltas = received.groupBy("page_id").agg(
        expr("count_if(next = label) - count_if(previous = label) AS came"),
        expr("count_if(next <> label) AS went"),
    )
    counts = {
        "inside": expr("inside + nvl(came, 0)"),
        "rival": expr("rival + nvl(went, 0)"),
    }
    updated = join_on_page_id(state, deltas).withColumns(counts)
    active_pages = updated.where(
        f"label <> previous OR {_modularity_gain_sql('rival', chance)} > 0"
    ).select("page_id")
    label_lookup = state.selectExpr("page_id", "label AS offer", "volume")
    responses = graph.receive(
        graph.send(active_pages, Direction.BOTH), label_lookup, spread_by="sender"
    )
    candidates = responses.selectExpr("sender AS page_id", "offer", "volume")
    fallback_state = updated.withColumnsRenamed(
        {name: f"kept_{name}" for name in counts}
    )
    latest_counts = {name: expr(f"nvl({name}, kept_{name})") for name in counts}
    return _select_moves(
        join_on_page_id(
            fallback_state, _select_best_communities(graph, candidates, state, chance)
        ).withColumns(latest_counts),
        chance,
    )


def _select_best_communities(
    graph: Graph, candidates: DataFrame, state: DataFrame, chance: float
) -> DataFrame:
    """Select each page's best candidate community (``offer``) and its score (``elsewhere``).

    ``inside`` counts links within the page's community, and ``rival`` is the most to any other.
    """
    received = graph.receive(
        candidates, state.select("page_id", "degree", "label"), spread_by="offer"
    )
    link_counts = received.groupBy(
        "page_id", "slice", "degree", "label", "offer", "volume"
    ).count()
    score_sql = f"if(offer <> label, count - {chance}D * degree * volume, NULL)"
    return link_counts.groupBy("page_id").agg(
        expr("sum(if(offer = label, count, 0)) AS inside"),
        expr("max(if(offer = label, 0, count)) AS rival"),
        expr(f"max({score_sql}) AS elsewhere"),
        expr(f"max_by(offer, {score_sql} + xxhash64(offer) / 1E26) AS offer"),
    )


def _modularity_gain_sql(score_col: str, chance: float) -> str:
    """Build SQL for the modularity gain of moving a page to a community scoring ``score_col``."""
    return f"{score_col} - inside + {chance}D * degree * (volume - degree)"


def _select_moves(pages: DataFrame, chance: float) -> tuple[DataFrame, dict]:
    gain = _modularity_gain_sql("elsewhere", chance)
    scored_pages = pages.selectExpr(
        *("page_id", "degree", "label", "inside", "rival"),
        f"{gain} AS gain",
        f"{_modularity_gain_sql('rival', chance)} > 0 AS is_unsettled",
        f"if({gain} > {_NO_GAIN}, offer, label) AS wanted",
        f"inside - {chance}D * degree * volume AS surplus",
    )
    return measure(
        scored_pages,
        restless="count_if(wanted <> label)",
        unsettled_ends="sum(if(is_unsettled, degree, 0))",
        keenest="max(struct(gain, page_id)).page_id",
        surplus="sum(cast(surplus AS decimal(28, 9)))",
    )
