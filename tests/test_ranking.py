"""Tests for PageRank, its snapshots and restarts."""

import json
import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkloom.graph import link_lists, pagerank
from linkloom.jobs import ranking
from linkloom.session import settings
from linkloom.sinks import outputs
from linkloom.sources import schemas
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    read_output_lines,
    write_parquet,
    write_text,
)

EDGES = [(1, 2), (1, 3), (1, 4), (2, 3), (3, 1), (6, 1), (6, 2), (7, 1)]


@pytest.fixture
def edge_file(tmp_path):
    return write_text(tmp_path / "edges.tsv", *(f"{src}\t{dst}" for src, dst in EDGES))


def get_file_mtimes(*directories: str) -> dict:
    return {
        file: file.stat().st_mtime_ns
        for directory in directories
        for file in Path(directory).iterdir()
    }


def test_single_iteration_matches_hand_computed_scores(spark):
    scores = dict(
        collect_rows(pagerank.pagerank(create_df(spark, EDGES, schemas.EDGES), steps=1))
    )
    assert scores == pytest.approx(
        {1: 2.275, 2: 0.858333, 3: 1.283333, 6: 0.15, 7: 0.15}, abs=1e-6
    )


def test_cycle_scores_stay_at_one_across_iterations(spark):
    cycle_df = create_df(
        spark, [(page, (page + 1) % 5) for page in range(5)], schemas.EDGES
    )
    assert_same_rows(
        pagerank.pagerank(cycle_df, steps=12), [(page, 1.0) for page in range(5)]
    )


def test_pagerank_stops_at_convergence_or_max_steps(spark):
    edges_df = create_df(spark, EDGES, schemas.EDGES)
    expected = [(*row, 5, True) for row in brute_force.pagerank(EDGES, 5).items()]
    assert_same_rows(pagerank.pagerank_until_stable(edges_df), expected)
    unconverged_df = pagerank.pagerank_until_stable(edges_df, max_steps=2)
    assert set(collect_rows(unconverged_df.select("iterations", "converged"))) == {
        (2, False)
    }


def test_many_iterations_do_not_stall_on_plan_size_estimates(spark):
    scores_df = pagerank.pagerank_until_stable(
        create_df(spark, EDGES, schemas.EDGES), None, 0, 32
    )
    assert_same_rows(
        scores_df.select("page_id", "score"), brute_force.pagerank(EDGES, 32).items()
    )


def test_seed_ranks_sorts_targets_numerically_and_rejects_overwrite(
    spark, tmp_path, out
):
    edges_path = write_text(
        tmp_path / "edges.tsv", "1\t10", "1\t9", "1\t9", "1\t1", "2\t1"
    )
    ranking.seed_ranks(spark, edges_path, out)
    assert sorted(read_output_lines(f"{out}/iter00")) == [
        "1\t1.0\t1,9,9,10",
        "2\t1.0\t1",
    ]
    with pytest.raises(FileExistsError):
        ranking.seed_ranks(spark, edges_path, out)


@pytest.mark.parametrize("edge_table", [False, True])
def test_restart_ignores_incomplete_snapshot(spark, edge_file, out, edge_table):
    ranking.seed_ranks(spark, edge_file, out, edge_table)
    ranking.run_ranking(spark, out, steps=2)
    complete_snapshots = [ranking.snapshot_path(out, step) for step in range(3)]
    mtimes_before = get_file_mtimes(*complete_snapshots)
    write_text(Path(out) / "iter03" / "part-00000", "1\t99.0")
    scores_df = ranking.run_ranking(spark, out, steps=4).select("page_id", "score")
    assert_same_rows(scores_df, brute_force.pagerank(EDGES, 4).items())
    assert len(read_output_lines(f"{out}/iter03")) == 5
    assert get_file_mtimes(*complete_snapshots) == mtimes_before


@pytest.mark.parametrize("edge_table", [False, True])
def test_ranking_resumes_from_standalone_snapshot(
    spark, edge_file, tmp_path, out, edge_table
):
    ranking.seed_ranks(spark, edge_file, out, edge_table)
    ranking.run_ranking(spark, out, steps=5)
    backup_dir = shutil.copytree(f"{out}/iter05", tmp_path / "kept")
    restore_dir = str(tmp_path / "elsewhere")
    ranking.restore_snapshot(spark, str(backup_dir), restore_dir, 5)
    scores_df = ranking.run_ranking(spark, restore_dir).select("page_id", "score")
    assert_same_rows(scores_df, brute_force.pagerank(EDGES).items())


def test_iterations_copy_edge_table_files_byte_for_byte(spark, edge_file, out):
    def read_edge_files(step: int) -> list[bytes]:
        files = Path(ranking.snapshot_path(out, step), "_edges").glob("*.parquet")
        return sorted(file.read_bytes() for file in files)

    ranking.seed_ranks(spark, edge_file, out, edge_table=True)
    # Add files from another Parquet writer, so a rewrite by Spark would change their bytes.
    for file_index, edges in enumerate([[(7, 2)], [], [(7, 2)]]):
        write_parquet(
            Path(out, "iter00", "_edges", f"part-{file_index}.parquet"),
            edges,
            schemas.EDGES,
        )
    scores_df = ranking.run_ranking(spark, out, steps=2).select("page_id", "score")
    assert len(read_edge_files(0)) == 4 and read_edge_files(0) == read_edge_files(
        1
    ) == read_edge_files(2)
    assert_same_rows(scores_df, brute_force.pagerank(EDGES + [(7, 2)] * 2, 2).items())


def test_copy_table_splits_oversized_files(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(outputs, "_MAX_COPIED_BYTES", 10)
    monkeypatch.setattr(outputs, "_ROWS_PER_COPIED_FILE", 3)
    write_parquet(tmp_path / "edges" / "part-0.parquet", EDGES, schemas.EDGES)
    outputs.copy_table(spark, str(tmp_path / "edges"), out)
    assert len(spark.read.parquet(out).inputFiles()) == 3
    assert_same_rows(spark.read.parquet(out), EDGES)


def test_snapshot_with_missing_edge_table_is_rejected(spark, edge_file, tmp_path, out):
    ranking.seed_ranks(spark, edge_file, out, edge_table=True)
    restore_dir = str(tmp_path / "elsewhere")
    ranking.restore_snapshot(spark, spark.read.text(f"{out}/iter00"), restore_dir, 0)
    with pytest.raises(PySparkException, match="_edges is missing"):
        ranking.run_ranking(spark, restore_dir)


def test_malformed_edges_are_quarantined(spark, tmp_path, out):
    # All lines but the first are deliberately malformed.
    ranking.seed_ranks(
        spark, write_text(tmp_path / "edges", "-1\t2", "x\t2", "1", "1\t 2"), out
    )
    assert read_output_lines(f"{out}/iter00") == ["-1\t1.0\t2"]
    rejected_records = [
        json.loads(line)["record"]
        for line in read_output_lines(f"{out}/iter00.rejected")
    ]
    assert sorted(rejected_records) == ["1", "1\t 2", "x\t2"]


def test_adjacency_list_of_skewed_source_is_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(link_lists, "MAX_SORTED_AT_ONCE", 500)
    edges_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) src", "id * 7 % 2000 dst"
    )
    targets_by_src = defaultdict(list)
    for src, dst in sorted(collect_rows(edges_df)):
        targets_by_src[src].append(str(dst))
    expected = [
        (src, 1.0, ",".join(targets)) for src, targets in targets_by_src.items()
    ]
    assert_same_rows(link_lists.build_adjacency_lists(edges_df), expected)
    chunks_df = link_lists.build_adjacency_chunks(
        edges_df.where("src = 0"), len(targets_by_src[0])
    )
    assert max(links.count(",") for *_, links in collect_rows(chunks_df)) < 500


def test_initial_scores_determine_which_pages_are_ranked(spark):
    initial_df = create_df(spark, [(1, 3.0), (4, 9.0), (99, 5.0)], schemas.SCORES)
    scores_df = pagerank.pagerank(
        create_df(spark, EDGES, schemas.EDGES), steps=1, initial=initial_df
    )
    assert_same_rows(scores_df, [(1, 0.15), (4, 1.0), (99, 0.15)])


def test_rank_output_respects_sort_order_and_limit(spark, edge_file, tmp_path, out):
    snapshot_path = write_text(
        tmp_path / "ranks", "1\t1.0", "2\t1.0", "3\t1.0", "6\t1.0", "7\t1.0"
    )
    top_ranks_df = ranking.rank_from_scores(
        spark, edge_file, snapshot_path, out, descending=True, limit=2
    )
    scores = brute_force.pagerank(EDGES)
    assert_same_rows(top_ranks_df, [(1, 1, scores[1]), (2, 3, scores[3])])
    scores_df = create_df(spark, scores.items(), schemas.SCORES)
    ranking.sort_ranks(
        spark, scores_df, str(tmp_path / "worst"), ascending=True, limit=2
    )
    assert read_output_lines(str(tmp_path / "worst")) == ["0.15\t6", "0.15\t7"]


def test_corrupt_snapshot_fails_iteration_without_committing_next_snapshot(
    spark, edge_file, out
):
    ranking.seed_ranks(spark, edge_file, out, edge_table=True)
    write_text(Path(out) / "iter00" / "part-99999", "1\tdamaged on purpose")
    with pytest.raises(PySparkException, match="damaged line"):
        ranking.run_ranking(spark, out)
    assert not (Path(out) / "iter01" / "_SUCCESS").exists()


def test_ranking_requires_snapshot(spark, out):
    with pytest.raises(FileNotFoundError):
        ranking.run_ranking(spark, out)


def test_ranks_are_sorted_numerically_across_part_files(spark, tmp_path, out):
    scores = {page_id: page_id * 7 % 25 / 2 for page_id in range(400)}
    snapshot_path = write_text(
        tmp_path / "ranks",
        *(f"{page_id}\t{score:E}" for page_id, score in scores.items()),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = ranking.sort_ranks(spark, snapshot_path, out)
    sorted_scores = sorted(scores.items(), key=lambda item: (-item[1], item[0]))
    assert len(list(Path(out).glob("part-*"))) > 1
    assert read_output_lines(out) == [
        f"{score}\t{page_id}" for page_id, score in sorted_scores
    ]
    assert_same_rows(
        ranked_df, [(rank, *item) for rank, item in enumerate(sorted_scores, 1)]
    )
