"""Streaming page view counts. Rows are pre-aggregated per task before reaching the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.functions.time import to_utc_date
from linkloom.operators.links import filter_articles, normalize_titles, get_title_owners
from linkloom.scratch import materialized
from linkloom.sinks.keyed_table import KeyedTable
from linkloom.sources import schemas
from linkloom.sources.files import Source, read_table
from linkloom.streaming.batches import (
    FILES_PER_BATCH,
    read_file_stream,
    run_until_caught_up,
    create_upsert_writer,
)

TOTALS = "title string, pageview bigint, last_hour timestamp"
DAILY_VIEWS = "page_id bigint, view_date date, pageview bigint, late_views bigint"


def stream_view_totals(
    spark: SparkSession,
    pagecounts: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the total view count and latest viewed hour for each title."""
    table = KeyedTable(spark, f"{folder}/totals", TOTALS, ["title"])
    traffic_df = read_file_stream(
        spark, pagecounts, schemas.PAGECOUNTS, files_per_batch
    )
    by_title = normalize_titles(traffic_df.where("title <> ''")).groupBy("title")
    totals_df = by_title.agg(
        expr("nvl(sum(view_count), 0) AS pageview"),
        expr("max(hour_start) AS last_hour"),
    )
    run_until_caught_up(create_upsert_writer(totals_df, table, f"{folder}/checkpoint"))
    return table.read()


def stream_daily_views(
    spark: SparkSession,
    pagecounts: str,
    pages: Source,
    redirects: Source,
    folder: str,
    late_hours: int = 24,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain view counts per article and UTC day.

    Rows loaded more than ``late_hours`` late are counted separately and appended to ``FOLDER/late``.
    Views are aggregated before the join to articles, so hot keys such as the main page do not skew
    it. The table is partitioned by day, so a micro-batch rewrites only the days it has rows for.
    """
    key_columns = ["page_id", "view_date"]
    table = KeyedTable(
        spark, f"{folder}/daily", DAILY_VIEWS, key_columns, "unix_date(view_date)"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with materialized(spark, batch_df) as updates_df:
            table.upsert(updates_df, batch_id)

    title_lookup_df = get_title_owners(
        filter_articles(
            read_table(spark, pages, schemas.PAGE_TITLES, ns="0"),
            read_table(spark, redirects, schemas.LINKS),
        )
    )
    traffic_df = read_file_stream(
        spark, pagecounts, schemas.PAGECOUNTS, files_per_batch
    )
    is_late = f"unix_micros(loaded_at) - unix_micros(hour_start) > {late_hours * 3_600_000_000}"
    by_title_and_day = normalize_titles(traffic_df).groupBy(
        "title", to_utc_date("hour_start").alias("view_date")
    )
    daily_df = by_title_and_day.agg(
        expr(f"nvl(sum(view_count) FILTER (WHERE NOT {is_late}), 0) AS pageview"),
        expr(f"nvl(sum(view_count) FILTER (WHERE {is_late}), 0) AS late_views"),
    )
    late_writer = traffic_df.where(is_late).writeStream.format("parquet")
    run_until_caught_up(
        create_upsert_writer(
            daily_df.join(title_lookup_df, "title"),
            table,
            f"{folder}/checkpoint",
            upsert_batch,
        ),
        late_writer.options(
            path=f"{folder}/late", checkpointLocation=f"{folder}/late_checkpoint"
        ),
    )
    return table.read()
