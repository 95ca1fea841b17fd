"""Streaming jobs that compute edit counts, edit bursts and post-edit views.

A revision may be redelivered at any time, so every revision ID is kept in state indefinitely.
Large wikis therefore need the RocksDB state store, which ``build_session`` configures.

The cost of a micro-batch scales with the data it affects. Counts are append-only. Bursts and views
are partitioned by week, and a batch reads and rewrites only the partitions near its event times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from linkloom.operators import edits as edit_operators
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.links import normalize_titles
from linkloom.scratch import materialized
from linkloom.sinks.keyed_table import KeyedTable
from linkloom.sources import schemas
from linkloom.streaming.batches import (
    FILES_PER_BATCH,
    read_file_stream,
    run_until_caught_up,
    create_upsert_writer,
)

ADDED_EDITS_SCHEMA = (
    "batch bigint, title string, editcount bigint, last_edited_at timestamp"
)
BURSTS_SCHEMA = "title string, started_at timestamp, ended_at timestamp, n_edits bigint"
HOURLY_VIEWS_SCHEMA = "title string, hour_start timestamp, view_count bigint"
VIEWS_AFTER_EDITS_SCHEMA = (
    "rev_id bigint, title string, edited_at timestamp, views_after bigint"
)

_BATCHES_PER_PARTITION = 64


def stream_edit_counts(
    spark: SparkSession,
    revisions: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the distinct revision count and latest edit time for each title.

    Each micro-batch writes incremental counts, which are aggregated into totals on read.
    """
    partition_expr = f"batch div {_BATCHES_PER_PARTITION}"
    table = KeyedTable(
        spark,
        f"{folder}/counts",
        ADDED_EDITS_SCHEMA,
        ["batch", "title"],
        partition_expr,
    )

    def append_counts(edits_df: DataFrame, batch_id: str) -> None:
        counts_df = edits_df.groupBy("title").agg(
            expr("count(*) AS editcount"), expr("max(edited_at) AS last_edited_at")
        )
        table.upsert(counts_df.withColumn("batch", lit(int(batch_id))), batch_id)

    new_edits_df = _deduplicate_revisions(
        _read_edit_stream(spark, revisions, files_per_batch)
    )
    run_until_caught_up(
        create_upsert_writer(new_edits_df, table, f"{folder}/checkpoint", append_counts)
    )
    return (
        table.read()
        .groupBy("title")
        .agg(
            expr("sum(editcount) AS editcount"),
            expr("max(last_edited_at) AS last_edited_at"),
        )
    )


def stream_edit_bursts(
    spark: SparkSession,
    revisions: str,
    folder: str,
    gap_minutes: int = 30,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each title's edits into bursts with gaps of at most ``gap_minutes``.

    A late edit can merge bursts of any age, which a watermarked session window would miss. Instead,
    each micro-batch is merged with, and replaces, the stored bursts for its titles that end no
    earlier than ``gap_minutes`` before the batch's first edit.
    """
    table = KeyedTable(
        spark,
        f"{folder}/bursts",
        BURSTS_SCHEMA,
        ["title", "ended_at"],
        _epoch_week_sql("ended_at"),
    )

    def merge_bursts(edits_df: DataFrame, batch_id: str) -> None:
        with materialized(
            spark, edit_operators.build_edit_spans(edits_df, gap_minutes)
        ) as spans_df:
            cutoff_expr = (
                f"min(started_at) - INTERVAL {int(gap_minutes)} MINUTES AS ended_at"
            )
            cutoff_weeks = table.parts_of(spans_df.selectExpr(cutoff_expr))
            recent_df = table.read(
                week for week in table.parts if cutoff_weeks and week >= cutoff_weeks[0]
            )
            stored_df = skew_safe_join(
                recent_df, spans_df.select("title").distinct(), "title", "left_semi"
            )
            merged_df = edit_operators.merge_spans(
                spans_df.union(stored_df), gap_minutes
            )
            changes_df = stored_df.selectExpr("*", "true AS is_old").union(
                merged_df.selectExpr("*", "false")
            )
            table.upsert(changes_df, batch_id, remove_if="is_old")

    new_edits_df = _deduplicate_revisions(
        _read_edit_stream(spark, revisions, files_per_batch)
    )
    run_until_caught_up(
        create_upsert_writer(new_edits_df, table, f"{folder}/checkpoint", merge_bursts)
    )
    return table.read()


def stream_views_after_edits(
    spark: SparkSession,
    revisions: str,
    pagecounts: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain, for each revision, its title's view count in the 24 hours after the edit.

    A stream-stream join would pair every edit of a hot title with every traffic row in one task.
    Instead, the streams are aggregated to distinct edits and hourly totals, and each micro-batch
    recomputes views only for new edits and for stored edits near the updated hours.
    """
    table = KeyedTable(
        spark,
        f"{folder}/readership",
        VIEWS_AFTER_EDITS_SCHEMA,
        ["rev_id"],
        _epoch_week_sql("edited_at"),
    )
    hourly_key = ["title", "hour_start"]
    hourly_table = KeyedTable(
        spark,
        f"{folder}/hourly",
        HOURLY_VIEWS_SCHEMA,
        hourly_key,
        _epoch_week_sql("hour_start"),
    )
    traffic_df = read_file_stream(
        spark, pagecounts, schemas.PAGECOUNTS, files_per_batch
    ).where("title <> ''")
    events_df = _read_edit_stream(spark, revisions, files_per_batch).unionByName(
        normalize_titles(traffic_df), allowMissingColumns=True
    )
    changes_df = events_df.groupBy("title", "rev_id", "edited_at", "hour_start").agg(
        expr("nvl(sum(view_count), 0) AS view_count")
    )

    def recompute_views(batch_df: DataFrame, batch_id: str) -> None:
        with materialized(spark, batch_df) as updates_df:
            hourly_df = updates_df.where("rev_id IS NULL")
            hourly_table.upsert(hourly_df, batch_id)
            new_edits_df = updates_df.where("rev_id IS NOT NULL").select(
                "rev_id", "title", "edited_at"
            )
            # The 24-hour window after an edit can extend into the next weekly partition.
            stored_df = table.read(
                week - offset
                for week in hourly_table.parts_of(hourly_df)
                for offset in (0, 1)
            )
            stale_df = edit_operators.find_affected_edits(
                stored_df.drop("views_after"), hourly_df
            )
            with materialized(
                spark, new_edits_df.union(stale_df).distinct()
            ) as affected_df:
                weeks = (
                    week + offset
                    for week in table.parts_of(affected_df)
                    for offset in (0, 1)
                )
                table.upsert(
                    edit_operators.views_after(affected_df, hourly_table.read(weeks)),
                    batch_id,
                )

    run_until_caught_up(
        create_upsert_writer(changes_df, table, f"{folder}/checkpoint", recompute_views)
    )
    return table.read()


def _epoch_week_sql(timestamp_col: str) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {7 * 24 * 3600})"


def _read_edit_stream(
    spark: SparkSession, revisions: str, files_per_batch: int
) -> DataFrame:
    revisions_df = read_file_stream(
        spark, revisions, schemas.REVISIONS, files_per_batch
    )
    return normalize_titles(revisions_df.where("title <> ''")).select(
        "rev_id", "title", "edited_at"
    )


def _deduplicate_revisions(edits_df: DataFrame) -> DataFrame:
    """Emit each revision once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a revision to one task, whereas an
    aggregation combines them map-side. In a streaming query, ``current_timestamp()`` is the batch
    timestamp, even when the batch is replayed.
    """
    grouped = edits_df.selectExpr("*", "current_timestamp() AS batch_time").groupBy(
        *edits_df.columns
    )
    flagged_df = grouped.agg(expr("min(batch_time) = max(batch_time) AS is_first"))
    return flagged_df.where("is_first").drop("is_first")
