"""Aggregate page views by title, article, namespace and day.

Traffic is always aggregated by title before any join, so high-traffic titles such as the main
page do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from linkloom.functions.text import normalize_title
from linkloom.functions.time import to_utc_date
from linkloom.operators.joins import skew_safe_join


def sum_views_by_raw_title(parsed_log: DataFrame) -> DataFrame:
    """Sum the views of ``ok`` log lines into ``pageview`` per raw, unnormalized ``title``.

    Other lines are excluded inside the sum because a filter would parse each line a second time.
    """
    total = expr("sum(if(status = 'ok', view_count, NULL)) AS pageview")
    return parsed_log.groupBy("title").agg(total).where("pageview IS NOT NULL")


def sum_per_title(df: DataFrame, amount: str, output_column: str) -> DataFrame:
    """Sum ``amount`` as ``output_column`` per non-empty normalized ``title``; nulls count as 0."""
    by_title = df.where("title <> ''").groupBy(normalize_title().alias("title"))
    return by_title.agg(expr(f"nvl(sum({amount}), 0) AS {output_column}"))


def sum_views_by_title(traffic: DataFrame) -> DataFrame:
    """Return the total ``pageview`` per normalized ``title`` across all sites and hours."""
    return sum_per_title(traffic, "view_count", "pageview")


def sum_views_by_article(traffic: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``page_id`` and total ``pageview`` for each title owner present in ``traffic``."""
    return (
        sum_views_by_title(traffic).join(owners, "title").select("page_id", "pageview")
    )


def views_with_redirects(
    traffic: DataFrame, articles: DataFrame, owners: DataFrame
) -> DataFrame:
    """Sum ``direct_views`` and ``redirected_views`` per article, using resolved title owners."""
    totals = (
        sum_views_by_title(traffic)
        .join(owners, "title")
        .groupBy("page_id")
        .agg(
            expr("sum(if(is_redirected, 0, pageview)) AS direct_views"),
            expr("sum(if(is_redirected, pageview, 0)) AS redirected_views"),
        )
    )
    return articles.select("page_id").join(totals, "page_id", "left").fillna(0)


def tag_namespaces(df: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``ns`` and ``bare_title`` from the ``title`` prefix; unknown prefixes get namespace 0."""
    by_prefix = namespaces.where("ns_name <> ''").groupBy(expr("ns_name AS prefix"))
    with_prefix = df.selectExpr("*", "left(title, instr(title, ':') - 1) AS prefix")
    return skew_safe_join(
        with_prefix, by_prefix.agg(expr("min(ns) AS ns")), "prefix", "left"
    ).selectExpr(
        *df.columns,
        "nvl(ns, 0) AS ns",
        "if(ns IS NULL, title, substring(title, length(prefix) + 2)) AS bare_title",
    )


def sum_daily_views(traffic: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``pageview`` per owner ``page_id`` and UTC ``view_date``, for days with traffic rows."""
    by_title_and_date = traffic.groupBy(
        normalize_title().alias("title"), to_utc_date("hour_start").alias("view_date")
    )
    totals = by_title_and_date.agg(expr("nvl(sum(view_count), 0) AS pageview"))
    return totals.join(owners, "title").select("page_id", "view_date", "pageview")


def detect_traffic_spikes(
    traffic: DataFrame, owners: DataFrame, min_views: int = 100, factor: int = 5
) -> DataFrame:
    """Find days whose views reach both ``min_views`` and ``factor`` times the prior 7-day mean.

    The first seven days of traffic are excluded because they lack a full lookback window. The
    window holds one row per article per day, regardless of view count.
    """
    first_date = traffic.select(F.min(to_utc_date("hour_start"))).scalar()
    previous_week = """
        nvl(sum(pageview) OVER (PARTITION BY page_id ORDER BY unix_date(view_date)
                                RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS previous_week
    """
    return (
        sum_daily_views(traffic, owners)
        .selectExpr("*", previous_week)
        .where(f"pageview >= {min_views} AND 7 * pageview >= {factor} * previous_week")
        .where(datediff("view_date", first_date) >= 7)
    )
