"""PageRank and its variants.

The basic step is ``score(v) = (1 - d) + d * sum(score(u) / out_degree(u))`` over the edges from
``u`` to ``v``. Scores are not normalised. Duplicate edges and self-loops count. Only pages with an
outgoing edge are ranked, and score sent to dangling pages is dropped. Rankings are returned as
materialized DataFrames with ``page_id`` and ``score``.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from linkloom.graph.messaging import Graph, join_on_page_id, filter_edges_by_source
from linkloom.scratch import checkpoint, materialize, release, create_small_dataframe

DAMPING = 0.85
STEPS = 10

_STEPS_PER_CHECKPOINT = 10
_STEPS_PER_ERROR_CHECK = 5
_TRACE = "step int, max_change double, mean_change double, total_score double"


def run_pagerank_steps(
    graph: Graph,
    pages: DataFrame,
    scores: DataFrame,
    steps: int = 1,
    damping: float = DAMPING,
    restart_terms: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run ``steps`` iterations from ``scores`` and return ``pages`` with their updated scores.

    ``scores`` must include ``degree``. ``restart_terms`` maps each score column to the score a page
    gets regardless of its incoming links. The steps are chained into one lazy plan with one
    shuffle each.
    """
    restart_terms = restart_terms or {"score": lit(base_score(damping))}
    contribution_sums = [
        F.sum(col(name) / col("degree")).alias(f"incoming_{name}")
        for name in restart_terms
    ]
    updates = [
        (restart + damping * coalesce(f"incoming_{name}", lit(0.0))).alias(name)
        for name, restart in restart_terms.items()
    ]
    columns = [*map(col, pages.columns), *updates]
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores, _ = checkpoint(scores)
        incoming = graph.send(scores).groupBy("page_id").agg(*contribution_sums)
        scores = join_on_page_id(pages, incoming).select(columns)
    return scores


def base_score(damping: float = DAMPING) -> float:
    """Return ``1 - damping``, rounded so a page with no in-links scores exactly 0.15 by default."""
    return round(1.0 - damping, 12)


def pagerank(
    edges: DataFrame,
    steps: int = STEPS,
    damping: float = DAMPING,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Run PageRank for a fixed number of steps, starting from 1.0 or the scores in ``initial``.

    If given, ``initial`` has one ``score`` per ``page_id``, and exactly those pages are ranked,
    with or without links. Other pages contribute nothing.
    """
    initial_scores = (
        None if initial is None else materialize(initial.select("page_id", "score"))
    )
    with Graph(edges) as graph:
        if initial_scores is None:
            initial_state = graph.senders().withColumn("score", lit(1.0))
        else:
            initial_state, _ = checkpoint(
                join_on_page_id(graph.adopt(initial_scores), graph.senders())
            )
        final_state = run_pagerank_steps(
            graph, initial_state.drop("score"), initial_state, steps, damping
        )
        scores = materialize(final_state.select("page_id", "score"))
    release(graph.edges)
    return graph.hand_back(scores)


def pagerank_until_stable(
    edges: DataFrame,
    initial: DataFrame | None = None,
    tolerance: float = 0.10,
    max_steps: int = STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Iterate until every score's relative change is below ``tolerance``, up to ``max_steps``.

    Pages start at their score in ``initial``, floored at the base score, or at 1.0 if they have
    none. The result also has ``iterations`` and ``converged``.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    initial_scores = (
        None if initial is None else materialize(initial.select("page_id", "score"))
    )
    with Graph(edges) as graph:
        step_results = _iter_steps_with_metrics(graph, initial_scores, damping)
        steps, converged = 0, False
        while steps < max_steps and not converged:
            scores, metrics = next(step_results)
            steps, converged = metrics["step"], metrics["max_change"] < tolerance
        convergence_cols = {"iterations": lit(steps), "converged": lit(converged)}
        return graph.hand_back(
            materialize(scores.select("page_id", "score").withColumns(convergence_cols))
        )


def convergence_trace(
    edges: DataFrame, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Return the maximum and mean relative score change and the total score for each ``step``."""
    with Graph(edges) as graph:
        step_results = islice(
            _iter_steps_with_metrics(graph, None, damping), steps if graph.size else 0
        )
        return create_small_dataframe(
            edges.sparkSession, [metrics for _, metrics in step_results], _TRACE
        )


def pagerank_with_error_bound(
    edges: DataFrame, error: float = 0.01, damping: float = DAMPING
) -> DataFrame:
    """Compute scores that are each provably within the relative ``error`` of the fixed point.

    A block of steps is a map ``x -> c + Bx`` with ``B`` non-negative and ``c`` its result from
    zero. The fixed point is ``(I - B)^-1 c``, and the distance to it from any ``x`` is
    ``(I - B)^-1`` applied to the block's residual. So once no score changes by more than
    ``error * c``, no relative error exceeds ``error``. Since that holds for any ``x``, the scores
    are extrapolated after the second block to speed up convergence.
    """
    if error <= 0 or not 0 <= damping < 1:
        raise ValueError(
            "scores only settle for a positive error and a damping below 1"
        )
    delta = col("score") - col("before")
    rate = least(delta / col("from_zero"), lit(damping**_STEPS_PER_ERROR_CHECK))
    extrapolated = col("score") + delta * rate / (1 - rate)
    with Graph(edges) as graph:

        def run_block(state: DataFrame, start_score: Column) -> DataFrame:
            pages = state.withColumn("before", start_score).drop("score")
            scores = pages.withColumnRenamed("before", "score")
            return run_pagerank_steps(
                graph, pages, scores, _STEPS_PER_ERROR_CHECK, damping
            )

        first_block = run_block(graph.senders(), lit(0.0))
        state, _ = checkpoint(first_block.withColumn("from_zero", col("score")))
        for block_number in count(2):
            state, metrics = checkpoint(
                run_block(state, extrapolated if block_number == 3 else col("score")),
                worst="nvl(max(abs(score - before) / from_zero), 0)",
            )
            if metrics["worst"] <= error:
                break
        return graph.hand_back(materialize(state.select("page_id", "score")))


def normalized_pagerank(
    pages: DataFrame, edges: DataFrame, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank as a probability distribution over all ``pages``.

    The score of dangling pages is redistributed uniformly. Edges from outside ``pages`` are
    dropped, and all edges must end at one of ``pages``.
    """
    page_ids = materialize(pages.select("page_id"))
    num_pages = max(page_ids.count(), 1)
    dangling_mass_expr = "nvl(sum(if(degree IS NULL, score, 0)), 0)"
    with Graph(filter_edges_by_source(edges, page_ids)) as graph:
        initial_state = join_on_page_id(
            graph.adopt(page_ids), graph.senders()
        ).withColumn("score", lit(1 / num_pages))
        scores, metrics = checkpoint(initial_state, stranded=dangling_mass_expr)
        for _ in range(steps):
            restart = lit(
                (base_score(damping) + damping * metrics["stranded"]) / num_pages
            )
            next_scores = run_pagerank_steps(
                graph, scores.drop("score"), scores, 1, damping, {"score": restart}
            )
            scores, metrics = checkpoint(next_scores, stranded=dangling_mass_expr)
        return graph.hand_back(materialize(scores.drop("degree")))


def weighted_pagerank(
    edges: DataFrame, weights: DataFrame, steps: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Run personalized PageRank with initial and restart scores proportional to ``weight``.

    Missing weights default to 0. Weights are scaled to a mean of 1 over the ranked pages; if all
    are 0, uniform weights are used.
    """
    page_weights = materialize(weights.select("page_id", "weight"))
    with Graph(edges) as graph:
        pages, metrics = checkpoint(
            join_on_page_id(graph.senders(), page_weights), mean="avg(nvl(weight, 0))"
        )
        scaled_weight = (
            zeroifnull("weight") / metrics["mean"] if metrics["mean"] else lit(1.0)
        )
        scores = _personalized_pagerank(
            graph, pages, {"score": scaled_weight}, steps, damping
        )
        return graph.hand_back(materialize(scores.select("page_id", "score")))


def topic_pagerank(
    edges: DataFrame,
    members: DataFrame,
    categories: Sequence[str],
    steps: int = STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Run topic-sensitive PageRank per ``category``, starting and restarting at its ``members``.

    Each category is a column of the same messages, so all rankings share the same shuffles.
    """
    if not categories:
        return members.select("category", "page_id", lit(0.0).alias("score")).limit(0)
    topics = {f"topic_{index}": name for index, name in enumerate(categories)}
    membership_flags = [
        bool_or(col("category") == name).alias(f"in_{topic}")
        for topic, name in topics.items()
    ]
    topic_members = members.where(col("category").isin(*categories))
    membership = materialize(topic_members.groupBy("page_id").agg(*membership_flags))
    personalization = {
        topic: when(col(f"in_{topic}"), 1.0).otherwise(0.0) for topic in topics
    }
    score_structs = [
        struct(lit(name).alias("category"), "page_id", col(topic).alias("score"))
        for topic, name in topics.items()
    ]
    with Graph(edges) as graph:
        pages, _ = checkpoint(join_on_page_id(graph.senders(), membership))
        scores = _personalized_pagerank(graph, pages, personalization, steps, damping)
        return graph.hand_back(
            materialize(scores.select(inline(array(*score_structs))))
        )


def _personalized_pagerank(
    graph: Graph,
    pages: DataFrame,
    personalization: dict[str, Column],
    steps: int,
    damping: float,
) -> DataFrame:
    """Compute one score column per ``personalization`` vector, used to start and to restart."""
    restart_terms = {
        name: base_score(damping) * weight for name, weight in personalization.items()
    }
    return run_pagerank_steps(
        graph, pages, pages.withColumns(personalization), steps, damping, restart_terms
    )


def _iter_steps_with_metrics(
    graph: Graph, initial: DataFrame | None, damping: float
) -> Iterator[tuple[DataFrame, dict]]:
    """Iterate indefinitely, yielding each step's scores and convergence metrics."""
    if initial is None:
        scores = graph.senders().withColumn("score", lit(1.0))
    else:
        start_score = greatest(coalesce("score", lit(1.0)), lit(base_score(damping)))
        scores = join_on_page_id(graph.senders(), initial).withColumn(
            "score", start_score
        )
    for step in count(1):
        pages = scores.selectExpr("page_id", "degree", "score AS before")
        scores, metrics = checkpoint(
            run_pagerank_steps(graph, pages, scores, 1, damping),
            max_change="nvl(max(abs(score - before) / before), 0)",
            mean_change="avg(abs(score - before) / before)",
            total_score="sum(score)",
        )
        yield scores, {"step": step, **metrics}
