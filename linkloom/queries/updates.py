"""Queries that incrementally update stored tables from a new batch or a stream.

Each query initializes a new store or stream from the wiki tables and returns its final state.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import merging
from linkloom.plans import from_dumps
from linkloom.scratch import new_path
from linkloom.session import run_concurrently
from linkloom.sources.wiki import Wiki
from linkloom.streaming import edits, pages, views

DELIVERY = "later"


def merge_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newer XML dump into the pages and return each page with its merge action."""
    wiki = Wiki(spark, folder)
    store_path = new_path(spark)
    merging.store_pages(spark, wiki.pages, store_path)
    return merging.merge_pages(spark, wiki.xml_records, store_path, DELIVERY)


def merge_link_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newer SQL dump into the link table, replacing the links of the pages it covers."""
    wiki = Wiki(spark, folder)
    store_path = new_path(spark)
    merging.store_links(spark, wiki.links, store_path)
    return merging.merge_links(spark, wiki.sql_lines, store_path, DELIVERY)


def refresh_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newer dump and return each article's title and updated rank."""
    wiki = Wiki(spark, folder)
    store_path = new_path(spark)
    output_path = new_path(spark)
    run_concurrently(
        spark,
        partial(merging.store_pages, spark, wiki.pages, store_path),
        partial(merging.store_links, spark, wiki.links, store_path),
        partial(merging.store_redirects, spark, wiki.redirects, store_path),
    )
    dumps = wiki.xml_records, wiki.sql_lines
    return from_dumps.refresh_ranks(spark, store_path, *dumps, DELIVERY, output_path)


def view_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert view totals from the newer traffic logs and return each total with its increment."""
    wiki = Wiki(spark, folder)
    store_path = new_path(spark)
    merging.store_views(spark, wiki.pagecounts, store_path)
    return merging.add_views(spark, wiki.export_lines("traffic"), store_path, DELIVERY)


def stream_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each title's total views and last viewed hour from the traffic stream."""
    return views.stream_view_totals(
        spark, Wiki(spark, folder).path("pagecounts"), new_path(spark)
    )


def stream_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each article's daily on-time and late-arriving views from the traffic stream."""
    wiki = Wiki(spark, folder)
    traffic_path = wiki.path("pagecounts")
    return views.stream_daily_views(
        spark, traffic_path, wiki.pages, wiki.redirects, new_path(spark)
    )


def stream_edit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each title's edit count and last edit time from the edit stream."""
    revisions_path = Wiki(spark, folder).path("page_revisions")
    return edits.stream_edit_counts(spark, revisions_path, new_path(spark))


def stream_edit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the edit stream by title, with a maximum gap of 30 minutes between edits."""
    revisions_path = Wiki(spark, folder).path("page_revisions")
    return edits.stream_edit_bursts(spark, revisions_path, new_path(spark))


def stream_views_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the views in the day after each revision from the edit and traffic streams."""
    wiki = Wiki(spark, folder)
    revisions_path = wiki.path("page_revisions")
    traffic_path = wiki.path("pagecounts")
    revision_views = edits.stream_views_after_edits(
        spark, revisions_path, traffic_path, new_path(spark)
    )
    return revision_views.select("rev_id", "views_after")


def stream_page_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's latest text from the stream of XML records."""
    return pages.stream_page_index(
        spark, Wiki(spark, folder).path("dump_xml"), new_path(spark)
    )
