"""Jobs that merge incremental batches into a store of wiki tables.

A store is a directory of :class:`~linkloom.sinks.keyed_table.KeyedTable` tables. ``delivery`` is a
caller-supplied batch id, such as a date. Each merge is one atomic, idempotent commit under that
id: readers see the previous version until it commits, and replaying a committed batch is a no-op.
Every row records the batch that last wrote it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.functions.parsing import quote_sql_string
from linkloom.operators import traffic, versions
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import cached
from linkloom.sinks.keyed_table import KeyedTable
from linkloom.sources import exports, page_dump, schemas, sql_dump
from linkloom.sources.files import Source, read_lines, read_table
from linkloom.sources.validation import filter_invalid, filter_valid

INITIAL_BATCH_ID = "first"

_TABLE_SPECS = {
    "pages": (f"{schemas.PAGES}, action string", "page_id"),
    "links": (schemas.LINKS, "from_id"),
    "redirects": (schemas.LINKS, "from_id"),
    "views": (f"{schemas.VIEW_TOTALS}, added bigint, action string", "title"),
}
_VALID_LINK_CONDITION = (
    "from_id IS NOT NULL AND ns IS NOT NULL AND title IS NOT NULL AND title <> ''"
)


def open_table(spark: SparkSession, store: str, name: str) -> KeyedTable:
    """Open a store's ``pages``, ``links``, ``redirects`` or ``views`` table."""
    schema, key = _TABLE_SPECS[name]
    return KeyedTable(spark, f"{store}/{name}", f"{schema}, delivery string", [key])


def store_pages(spark: SparkSession, pages: Source, store: str) -> None:
    """Initialize a store's page table."""
    rows = read_table(spark, pages, schemas.PAGES).selectExpr(
        "*", "'inserted' AS action"
    )
    _upsert_batch(open_table(spark, store, "pages"), INITIAL_BATCH_ID, rows)


def store_links(spark: SparkSession, links: Source, store: str) -> None:
    """Initialize a store's link table, quarantining links without an id, title or namespace."""
    rows = read_table(spark, links, schemas.LINKS)
    table = open_table(spark, store, "links")
    _upsert_batch(
        table,
        INITIAL_BATCH_ID,
        rows.where(_VALID_LINK_CONDITION),
        rejected=_get_rejected_links(rows),
    )


def store_redirects(spark: SparkSession, redirects: Source, store: str) -> None:
    """Initialize a store's redirect table."""
    rows = read_table(spark, redirects, schemas.LINKS)
    _upsert_batch(open_table(spark, store, "redirects"), INITIAL_BATCH_ID, rows)


def store_views(spark: SparkSession, pagecounts: Source, store: str) -> None:
    """Initialize a store's view totals from hourly traffic."""
    totals = traffic.sum_views_by_title(
        read_table(spark, pagecounts, schemas.PAGECOUNTS)
    )
    rows = totals.selectExpr("*", "pageview AS added", "'inserted' AS action")
    _upsert_batch(open_table(spark, store, "views"), INITIAL_BATCH_ID, rows)


def merge_pages(
    spark: SparkSession, dump: Source, store: str, delivery: str
) -> DataFrame:
    """Upsert the pages of an XML dump that are new or more recent than the stored version.

    Returns all stored pages with this batch's ``action`` for each: inserted, updated or kept.
    """
    table = open_table(spark, store, "pages")
    with cached(page_dump.parse_pages(page_dump.read_records(spark, dump))) as parsed:
        changed_pages = versions.get_changed_pages(table.read(), filter_valid(parsed))
        _upsert_batch(table, delivery, changed_pages, rejected=filter_invalid(parsed))
    action_expr = (
        f"if(delivery = {quote_sql_string(delivery)}, action, 'kept') AS action"
    )
    return table.read().selectExpr(
        *schemas.parse_field_types(schemas.PAGES), action_expr
    )


def merge_links(
    spark: SparkSession, dump: Source, store: str, delivery: str
) -> DataFrame:
    """Replace all links of each page that has a link in a SQL dump.

    Truncated statements and links with missing fields are quarantined with the table's rejects.
    Returns all stored links with their ``origin``: ``dump`` for this batch, otherwise ``stored``.
    """
    table = open_table(spark, store, "links")
    with cached(
        sql_dump.filter_table_rows(sql_dump.read_parsed(spark, dump), "pagelinks")
    ) as parsed:
        rejected = filter_invalid(parsed).union(
            _get_rejected_links(filter_valid(parsed))
        )
        _upsert_batch(
            table,
            delivery,
            filter_valid(parsed).where(_VALID_LINK_CONDITION),
            rejected=rejected,
        )
    origin_expr = (
        f"if(delivery = {quote_sql_string(delivery)}, 'dump', 'stored') AS origin"
    )
    return table.read().selectExpr(
        *schemas.parse_field_types(schemas.LINKS), origin_expr
    )


def merge_redirects(
    spark: SparkSession, dump: Source, store: str, delivery: str
) -> DataFrame:
    """Replace the redirects of pages changed in this batch, deleting any absent from its SQL dump.

    The batch's pages must be merged first. Returns all stored redirects.
    """
    pages = open_table(spark, store, "pages")
    table = open_table(spark, store, "redirects")
    if not pages.has_batch(delivery):
        raise ValueError(f"merge the pages of delivery {delivery} before its redirects")
    changed_ids = (
        pages.read()
        .where(f"delivery = {quote_sql_string(delivery)}")
        .selectExpr("page_id AS from_id")
    )
    tombstones = changed_ids.selectExpr("*", "true AS clear")
    with cached(
        sql_dump.filter_table_rows(sql_dump.read_parsed(spark, dump), "redirect")
    ) as parsed:
        incoming_redirects = skew_safe_join(
            filter_valid(parsed), changed_ids, "from_id", "left_semi"
        )
        rows = incoming_redirects.unionByName(tombstones, allowMissingColumns=True)
        _upsert_batch(
            table, delivery, rows, rejected=filter_invalid(parsed), remove_if="clear"
        )
    return table.read().drop("delivery")


def add_views(
    spark: SparkSession, logs: Source, store: str, delivery: str
) -> DataFrame:
    """Add a batch of traffic logs to the stored view totals, exactly once.

    Returns all totals with this batch's increment (``added``) and ``action`` for each.
    """
    table = open_table(spark, store, "views")
    parsed = exports.parse_traffic(read_lines(spark, logs))
    increments = traffic.sum_views_by_title(filter_valid(parsed))
    _upsert_batch(
        table,
        delivery,
        versions.increment_view_totals(table.read(), increments),
        rejected=filter_invalid(parsed),
    )
    is_current_batch = f"delivery = {quote_sql_string(delivery)}"
    return table.read().selectExpr(
        "title",
        "pageview",
        f"if({is_current_batch}, added, 0) AS added",
        f"if({is_current_batch}, action, 'kept') AS action",
    )


def _get_rejected_links(links: DataFrame) -> DataFrame:
    rejected = links.where(f"NOT ({_VALID_LINK_CONDITION})")
    return rejected.selectExpr("'incomplete' AS reason", "to_json(struct(*)) AS record")


def _upsert_batch(
    table: KeyedTable,
    delivery: str,
    rows: DataFrame,
    rejected: DataFrame | None = None,
    remove_if: str = "false",
) -> None:
    table.upsert(
        rows.withColumn("delivery", lit(delivery)), delivery, remove_if, rejected
    )
