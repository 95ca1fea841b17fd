"""Compute the inserts and updates that an incremental delivery applies to a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.joins import skew_safe_join, sized
from linkloom.sources import schemas


def get_latest_pages(records: DataFrame) -> DataFrame:
    """Return the latest record for each page in a batch or streaming DataFrame.

    Ties on edit time are broken by title, text and namespace, with nulls lowest, so the result
    does not depend on input order.
    """
    latest = expr("max(struct(edited_at, title, wikitext, ns)) AS newest")
    pages = records.groupBy("page_id").agg(latest).selectExpr("page_id", "newest.*")
    return pages.selectExpr(*schemas.parse_field_types(schemas.PAGES))


def newest_of_repeated(records: DataFrame) -> DataFrame:
    """Return the latest record only for pages with multiple records. Scans ``records`` twice."""
    duplicate_ids = sized(
        records.groupBy("page_id").count().where("count > 1").drop("count")
    )
    return get_latest_pages(
        skew_safe_join(records, duplicate_ids, "page_id", "left_semi")
    )


def get_changed_pages(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest records of new or newly edited pages; ``action`` is inserted or updated."""
    existing = stored.selectExpr(
        "page_id", "edited_at AS stored_at", "'updated' AS action"
    )
    is_changed = "action IS NULL OR nvl(edited_at > stored_at, edited_at IS NOT NULL)"
    changes = (
        get_latest_pages(records).join(existing, "page_id", "left").where(is_changed)
    )
    return changes.drop("stored_at").fillna({"action": "inserted"})


def increment_view_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the new ``pageview`` total per title in ``batch``, with ``added`` and ``action``."""
    previous_totals = stored.selectExpr("title", "pageview AS before")
    return batch.join(previous_totals, "title", "left").selectExpr(
        "title",
        "nvl(before, 0) + pageview AS pageview",
        "pageview AS added",
        "if(before IS NULL, 'inserted', 'updated') AS action",
    )
