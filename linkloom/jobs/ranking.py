"""Jobs that run PageRank with a snapshot after every step and export the results.

A snapshot folder contains ``iter00``, ``iter01`` and so on, each with one line per page: id, score
and adjacency list. An adjacency list must fit in one task, so large graphs are seeded with an edge
table instead. Each snapshot then stores its links in a nested ``_edges`` table and marks its lines
accordingly. That table is immutable, so each step only copies its files. In either format, a
complete snapshot is enough to resume the ranking.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, expr

from linkloom import folders
from linkloom.graph import link_lists, pagerank
from linkloom.graph.messaging import Graph, join_on_page_id
from linkloom.graph.rank_reports import join_scores_with_titles
from linkloom.operators.ordering import add_running_total
from linkloom.scratch import checkpoint, materialize, materialized, measure, release
from linkloom.session import run_concurrently
from linkloom.sinks import outputs
from linkloom.sources import exports, schemas
from linkloom.sources.files import Source, is_table, read_lines, read_table
from linkloom.sources.rank_state import SNAPSHOT_LINE, parse_rank_state
from linkloom.sources.saved import read_scores
from linkloom.sources.tsv import parse_tsv, tsv_line
from linkloom.sources.validation import (
    filter_invalid,
    filter_invalid_or_conflicting,
    deduplicate_by_page_id,
    filter_valid,
)

_STATE_SCHEMA = f"{schemas.SCORES}, links string"

# Edge-table snapshot lines end with the table name to distinguish them from pages without links.
_EDGE_TABLE = "_edges"
_EDGE_TABLE_MARKER = f"'\t\t{_EDGE_TABLE}'"

_log = logging.getLogger(__name__)


def snapshot_path(folder: str, step: int) -> str:
    """Return the path of the snapshot written after ``step`` steps."""
    return f"{folder}/iter{step:02d}"


def seed_ranks(
    spark: SparkSession, edges: Source, folder: str, edge_table: bool = False
) -> DataFrame:
    """Write a new ``iter00`` snapshot with a score of 1.0 for every page with an outgoing link.

    With ``edge_table``, this and all later snapshots store an edge table instead of adjacency
    lists, so a page's links are never collected in one task. Malformed edges are quarantined.
    """
    path = snapshot_path(folder, 0)
    outputs.require_absent(spark, path)
    parsed, metrics = measure(
        _read_edges(spark, edges), refused="count_if(status <> 'ok')"
    )
    if metrics["refused"]:
        outputs.quarantine(filter_invalid(parsed), path, "text")
    valid_edges = filter_valid(parsed)
    if edge_table:
        _write_snapshot(
            valid_edges.selectExpr("src AS page_id", "1D AS score").distinct(),
            path,
            valid_edges,
        )
    else:
        _write_snapshot(link_lists.build_adjacency_lists(valid_edges), path)
    release(parsed)
    return _read_snapshot(spark, path)


def restore_snapshot(
    spark: SparkSession, snapshot: Source, folder: str, step: int
) -> DataFrame:
    """Copy an external snapshot into ``folder`` as the snapshot for ``step``."""
    path = snapshot_path(folder, step)
    outputs.require_absent(spark, path)
    sanitized_line = r"regexp_replace(value, '[\r\n\uFEFF]', '\uFFFD')"
    edge_table_path = (
        None if isinstance(snapshot, DataFrame) else _find_edge_table(spark, snapshot)
    )
    tables = {} if edge_table_path is None else {_EDGE_TABLE: edge_table_path}
    outputs.write_lines_with_tables(
        read_lines(spark, snapshot), sanitized_line, path, tables
    )
    return spark.read.text(path)


def run_ranking(
    spark: SparkSession,
    folder: str,
    steps: int = pagerank.STEPS,
    damping: float = pagerank.DAMPING,
) -> DataFrame:
    """Resume PageRank from the last complete snapshot in ``folder`` and run through step ``steps``.

    Complete snapshots are left untouched and partial ones are overwritten. Scores are written at
    full precision, so a resumed run matches an uninterrupted one. Each snapshot is written while
    the next step is computed.
    """
    last_step = _find_last_complete_step(spark, folder, steps)
    if last_step < steps:
        path = snapshot_path(folder, last_step)
        edge_table_path = _find_edge_table(spark, path)
        state, graph = (
            _load_adjacency_snapshot
            if edge_table_path is None
            else _load_edge_table_snapshot
        )(spark, path)
        with graph:
            scores, _ = checkpoint(join_on_page_id(graph.adopt(state), graph.senders()))
            run_step = partial(_run_step, graph, damping)
            scores = run_step(scores)
            for step in range(last_step + 1, steps):
                write = partial(
                    _write_snapshot,
                    scores,
                    snapshot_path(folder, step),
                    edge_table_path,
                )
                scores, _ = run_concurrently(spark, partial(run_step, scores), write)
            _write_snapshot(scores, snapshot_path(folder, steps), edge_table_path)
    return _read_snapshot(spark, snapshot_path(folder, steps))


def rank_from_scores(
    spark: SparkSession,
    edges: Source,
    scores: Source,
    output: str,
    descending: bool = False,
    limit: int = 0,
) -> DataFrame:
    """Run PageRank on only the pages in ``scores``, starting from those scores, and write them.

    The output has the :func:`sort_ranks` format but is ascending by default. The sort key is
    rounded to nine decimals so that floating-point summation order does not affect the ranking.
    """
    outputs.require_absent(spark, output)
    with materialized(spark, _read_edges(spark, edges)) as parsed:
        outputs.quarantine(filter_invalid(parsed), output, "text")
        ranked = pagerank.pagerank(
            filter_valid(parsed), initial=read_scores(spark, scores)
        )
    return _write_sorted(ranked, "round(score, 9)", not descending, limit, output)


def sort_ranks(
    spark: SparkSession,
    snapshot: Source,
    output: str,
    ascending: bool = False,
    limit: int = 0,
) -> DataFrame:
    """Write each page's score and id, highest score first by default, to new files ordered by name.

    A positive ``limit`` caps the row count. Returns the written rows with their rank in ``place``,
    which is computed per file rather than in a single task.
    """
    return _write_sorted(
        read_scores(spark, snapshot), "score", ascending, limit, output
    )


def name_ranks(
    spark: SparkSession, titles: Source, snapshot: Source, output: str
) -> DataFrame:
    """Write the title, id and score of the pages that have both a title and a saved rank."""
    titled_scores = join_scores_with_titles(
        read_scores(spark, snapshot), read_table(spark, titles, schemas.TITLES)
    )
    return outputs.write_tsv(titled_scores, output, replace=True)


def _run_step(graph: Graph, damping: float, scores: DataFrame) -> DataFrame:
    """Run one PageRank step and checkpoint it, preserving partitioning to avoid another shuffle."""
    return checkpoint(
        pagerank.run_pagerank_steps(graph, scores.drop("score"), scores, 1, damping)
    )[0]


def _write_sorted(
    df: DataFrame, sort_expr: str, ascending: bool, limit: int, output: str
) -> DataFrame:
    sorted_df = df.orderBy(expr(sort_expr), "page_id", ascending=[ascending, True])
    limited_df = sorted_df.limit(limit) if limit > 0 else sorted_df
    lines = outputs.write_lines(limited_df, tsv_line(schemas.SORTED_SCORES), output)
    saved_df = parse_tsv(
        lines.selectExpr("value", "_metadata.file_name"), schemas.SORTED_SCORES
    )
    direction = "ASC" if ascending else "DESC"
    ranked_df = add_running_total(
        saved_df, "file_name", f"{sort_expr} {direction}, page_id", "1"
    )
    return ranked_df.selectExpr("running_total AS place", "page_id", "score")


def _read_edges(spark: SparkSession, edges: Source) -> DataFrame:
    """Read edges from a table or text files, with ``status`` and, if invalid, the raw ``record``."""
    if is_table(spark, edges):
        status_expr = "CASE WHEN src IS NULL THEN 'bad_source' WHEN dst IS NULL THEN 'bad_target' END"
        parsed = read_table(spark, edges, schemas.EDGES).selectExpr(
            f"nvl({status_expr}, 'ok') AS status",
            "src",
            "dst",
            "to_json(struct(src, dst)) AS record",
        )
    else:
        parsed = exports.parse_edges(read_lines(spark, edges))
    return parsed.withColumn("record", expr("if(status = 'ok', NULL, record)"))


def _find_edge_table(spark: SparkSession, snapshot: str) -> str | None:
    path = f"{snapshot}/{_EDGE_TABLE}"
    return path if folders.is_write_complete(spark, path) else None


def _find_last_complete_step(spark: SparkSession, folder: str, steps: int) -> int:
    for step in range(steps, -1, -1):
        if folders.is_write_complete(spark, snapshot_path(folder, step)):
            return step
    raise FileNotFoundError(f"no complete snapshot in {folder}")


def _load_adjacency_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, Graph]:
    """Load an adjacency-list snapshot. It may be external, so invalid lines are quarantined."""
    is_adjacency_line = expr(f"NOT endswith(value, {_EDGE_TABLE_MARKER})")
    check = assert_true(
        is_adjacency_line, f"the table {_EDGE_TABLE} is missing from {path}"
    )
    parsed = parse_rank_state(spark.read.text(path).where(check.isNull()))
    state, _ = run_concurrently(
        spark,
        partial(materialize, deduplicate_by_page_id(parsed)),
        partial(
            outputs.quarantine, filter_invalid_or_conflicting(parsed), path, "text"
        ),
    )
    return state.drop("out_degree"), Graph(link_lists.compute_contributions(state))


def _load_edge_table_snapshot(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Graph]:
    """Load an edge-table snapshot.

    Only these jobs write this format, so an invalid line indicates corruption and fails the step.
    """
    edges = spark.read.schema(schemas.EDGES).parquet(f"{path}/{_EDGE_TABLE}/part-*")
    scores = _read_snapshot(spark, path).drop("links")
    check = assert_true(
        expr("page_id IS NOT NULL AND score >= 0"), f"damaged line in {path}"
    )
    return scores.where(check.isNull()), Graph(edges, is_stored=True)


def _read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return parse_tsv(spark.read.text(path), _STATE_SCHEMA, links="''")


def _write_snapshot(
    state: DataFrame, path: str, edges: DataFrame | str | None = None
) -> None:
    if edges is None:
        outputs.write_lines(state, SNAPSHOT_LINE, path, replace=True)
    else:
        line_expr = (
            f"concat(string(page_id), '\t', string(score), {_EDGE_TABLE_MARKER})"
        )
        outputs.write_lines_with_tables(state, line_expr, path, {_EDGE_TABLE: edges})
    _log.info("wrote %s", path)
