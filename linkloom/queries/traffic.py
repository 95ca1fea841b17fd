"""Queries on page view traffic."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import redirects, traffic
from linkloom.operators.ordering import top_per_group
from linkloom.queries import inputs
from linkloom.sources.wiki import Wiki

ARTICLES_PER_DAY = 10


def tag_title_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested title with its views and the namespace derived from its prefix."""
    wiki = Wiki(spark, folder)
    tagged_views = traffic.tag_namespaces(
        traffic.sum_views_by_title(wiki.pagecounts), wiki.namespaces
    )
    return tagged_views.select("title", "ns", "bare_title", "pageview")


def views_through_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's direct views and the views it receives through redirects."""
    wiki = Wiki(spark, folder)
    title_owners = redirects.resolve_final_owners(wiki.pages, wiki.redirects)
    return traffic.views_with_redirects(
        wiki.pagecounts, inputs.articles(wiki), title_owners
    )


def daily_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed articles per UTC day."""
    wiki = Wiki(spark, folder)
    daily_views = traffic.sum_daily_views(wiki.pagecounts, inputs.owners(wiki)).where(
        "pageview > 0"
    )
    top_articles = top_per_group(
        daily_views, "view_date", ARTICLES_PER_DAY, "pageview", "page_id"
    )
    articles_with_titles = top_articles.join(wiki.pages, "page_id")
    return articles_with_titles.select(
        "view_date", "place", "page_id", "title", "pageview"
    )


def traffic_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when an article's views reached both 100 and five times the prior week's mean."""
    wiki = Wiki(spark, folder)
    return traffic.detect_traffic_spikes(wiki.pagecounts, inputs.owners(wiki))
