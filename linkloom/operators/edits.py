"""Edit counts, edit bursts and post-edit page views."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, date_add, explode, expr

from linkloom.functions.text import normalize_title
from linkloom.functions.time import to_utc_date
from linkloom.operators.joins import skew_safe_join

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 24 * 60 * _MICROS_PER_MINUTE


def count_edits(revisions: DataFrame) -> DataFrame:
    """Return ``editcount`` per normalized ``title``, counting duplicate revisions once."""
    by_title = revisions.where("title <> ''").groupBy(normalize_title().alias("title"))
    return by_title.agg(expr("count(DISTINCT rev_id) AS editcount"))


def build_edit_spans(edits: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate distinct edits into at most one span per title and ``gap_minutes`` bucket.

    Edits in the same time bucket are less than ``gap_minutes`` apart, so they always share a burst.
    """
    time_bucket = expr(f"floor(unix_seconds(edited_at) / {gap_minutes * 60}) AS slot")
    spans = edits.groupBy("title", time_bucket).agg(
        expr("min(edited_at) AS started_at"),
        expr("max(edited_at) AS ended_at"),
        expr("count(*) AS n_edits"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each title by merging spans and existing bursts at most ``gap_minutes`` apart.

    The window partition for a title is bounded by the time range rather than the edit count:
    17,520 rows per year with a 30-minute gap.
    """
    window_spec = "PARTITION BY title ORDER BY started_at, ended_at"
    is_burst_start = f"""
        unix_micros(started_at) - unix_micros(max(ended_at) OVER (
            {window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
        > {gap_minutes * _MICROS_PER_MINUTE} AS opens_burst
    """
    with_burst_id = spans.selectExpr("*", is_burst_start).selectExpr(
        "*", f"count_if(opens_burst) OVER ({window_spec}) AS burst"
    )
    bursts = with_burst_id.groupBy("title", "burst").agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(n_edits) AS n_edits"),
    )
    return bursts.drop("burst")


def views_after(edits: DataFrame, hourly_views: DataFrame) -> DataFrame:
    """Add ``views_after``, the total views of hours starting within a day after each distinct edit.

    ``hourly_views`` has one row per ``title`` and ``hour_start``. Each edit is joined on its own
    date and the next, so it matches at most 48 rows regardless of how active its title is.
    """
    views_with_date = hourly_views.withColumn("date", to_utc_date("hour_start"))
    delay = "unix_micros(hour_start) - unix_micros(edited_at)"
    views_in_window = f"if({delay} >= 0 AND {delay} < {_MICROS_PER_DAY}, view_count, 0)"
    joined = skew_safe_join(
        _explode_join_dates(edits), views_with_date, ["title", "date"], "left"
    )
    return joined.groupBy(*edits.columns).agg(
        expr(f"sum({views_in_window}) AS views_after")
    )


def find_affected_edits(edits: DataFrame, hourly_views: DataFrame) -> DataFrame:
    """Return the edits whose :func:`views_after` result may depend on ``hourly_views``.

    An edit appears twice if both of its join dates match.
    """
    join_keys = hourly_views.select(
        "title", to_utc_date("hour_start").alias("date")
    ).distinct()
    return skew_safe_join(
        _explode_join_dates(edits), join_keys, ["title", "date"], "left_semi"
    ).drop("date")


def _explode_join_dates(edits: DataFrame) -> DataFrame:
    date = to_utc_date("edited_at")
    return edits.withColumn("date", explode(array(date, date_add(date, 1))))
