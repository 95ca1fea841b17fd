"""Tests for cluster-scale behavior: skewed joins, broadcast thresholds and shared checkpoints."""

import threading
from functools import partial
from pathlib import Path

import pytest

from linkloom import Wiki, scratch
from linkloom.graph import pagerank
from linkloom.operators import links, ordering, redirects, traffic
from linkloom.operators.joins import skew_safe_join, sized
from linkloom.session import settings, run_concurrently
from linkloom.sources import schemas
from tests import brute_force
from tests.support import assert_same_rows, create_df, get_physical_plan

# These settings make Spark plan a hundred thousand rows the way it would plan billions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    return spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "hash(id) noise"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed, how):
    with settings(spark, LARGE_SCALE_CONF):
        counts_df = skewed.groupBy("key").count().where("count > 1")
        joined_df = skew_safe_join(skewed, counts_df, "key", how)
        result_df = joined_df.groupBy("key").max(*joined_df.columns)
        result_df.toArrow()
        assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("threshold", "fits"), [("1m", True), ("1k", False), ("-1", False)]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, threshold, fits
):
    lookup_df = spark.range(5000).selectExpr("id AS key", "sha1(string(id)) AS text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "Broadcast"
            in get_physical_plan(skew_safe_join(skewed, sized(lookup_df), "key"))
        ) == fits


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(ordering.top_per_group(skewed, "key", 5, "noise", "noise"))
    assert plan.index("Exchange") < plan.index("5, Partial")


def test_views_are_partially_aggregated_before_shuffle(spark, sample):
    plan = get_physical_plan(
        traffic.sum_views_by_title(Wiki(spark, sample("sf0.001")).pagecounts)
    )
    assert plan.index("Exchange") < plan.index("partial_sum")


def test_article_scan_pushes_down_filter_and_prunes_wikitext(spark, sample):
    wiki = Wiki(spark, sample("sf0.001"))
    plan = get_physical_plan(
        links.get_title_owners(links.filter_articles(wiki.pages, wiki.redirects))
    )
    assert "EqualTo(ns,0)" in plan and "wikitext" not in plan


def test_materialize_and_checkpoint_write_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    checkpointed_df, _ = scratch.checkpoint(spark.range(3))
    assert (
        list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
        and checkpointed_df.count() == 3
    )


def test_pagerank_recovers_from_loss_of_cached_blocks_and_shuffle_files(
    spark, monkeypatch
):
    spark_env = spark.sparkContext._jsc.sc().env()

    def checkpoint_and_simulate_executor_loss(df, **aggregates):
        result = scratch.checkpoint(df, **aggregates)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return result

    monkeypatch.setattr(pagerank, "checkpoint", checkpoint_and_simulate_executor_loss)
    edges = [
        (page, page * factor % 11)
        for page in range(11)
        for factor in range(page % 3 + 1)
    ]
    scores_df = pagerank.pagerank_until_stable(
        create_df(spark, edges, schemas.EDGES), None, 0, 3
    )
    assert_same_rows(
        scores_df.select("page_id", "score"), brute_force.pagerank(edges, 3).items()
    )


def test_pagerank_does_not_change_conf_of_concurrent_query(spark, skewed, monkeypatch):
    original_conf, snapshots = spark.conf.getAll, []

    def capture_conf_and_plan() -> None:
        snapshots.append(
            (spark.conf.getAll, get_physical_plan(skewed.groupBy("key").count()))
        )

    def checkpoint_with_concurrent_query(df, **aggregates):
        assert "AdaptiveSparkPlan" not in get_physical_plan(df)
        return run_concurrently(
            spark, partial(scratch.checkpoint, df, **aggregates), capture_conf_and_plan
        )[0]

    monkeypatch.setattr(pagerank, "checkpoint", checkpoint_with_concurrent_query)
    edges_df = create_df(spark, [(1, 2), (2, 1), (3, 1)], schemas.EDGES)
    assert pagerank.pagerank_until_stable(edges_df, None, 0, 2).sparkSession is spark
    assert len(snapshots) == 2
    assert all(
        conf == original_conf and "AdaptiveSparkPlan" in plan
        for conf, plan in snapshots
    )


def test_resolve_chains_cleans_up_intermediate_tables(spark):
    pages_df = spark.range(40).selectExpr(
        "id AS page_id", "string(id) AS title", "0 AS ns"
    )
    chain_df = spark.range(39).selectExpr(
        "id AS from_id", "string(id + 1) AS title", "0 AS ns"
    )
    existing_paths = set(Path(scratch.get_run_folder(spark)).glob("*"))
    assert (
        redirects.resolve_chains(pages_df, chain_df).where("target_id = 39").count()
        == 39
    )
    assert len(set(Path(scratch.get_run_folder(spark)).glob("*")) - existing_paths) == 1


def test_clearing_scratch_removes_only_current_application_dir(spark):
    other_app_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "someone-else"
    other_app_dir.mkdir()
    scratch.materialize(spark.range(3))
    scratch.clear(spark)
    assert other_app_dir.exists() and not Path(scratch.get_run_folder(spark)).exists()


def test_settings_are_restored_only_after_last_thread_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original = spark.conf.get(key)
    entry_barrier = threading.Barrier(2)
    first_exited = threading.Event()

    def read_overridden_conf(is_first: bool) -> str:
        with settings(spark, {key: "7"}):
            entry_barrier.wait(30)
            if not is_first:
                first_exited.wait(30)
            value = spark.conf.get(key)
        first_exited.set()
        return value

    assert run_concurrently(
        spark, partial(read_overridden_conf, True), partial(read_overridden_conf, False)
    ) == ["7", "7"]
    assert spark.conf.get(key) == original
