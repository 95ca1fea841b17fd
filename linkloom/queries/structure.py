"""Queries on link graph structure: degrees, components, distances and neighbourhoods."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import (
    cocitation,
    communities,
    components,
    distances,
    embeddings,
    hits,
)
from linkloom.operators import link_reports, sketches
from linkloom.operators.ordering import top_rows
from linkloom.queries import inputs
from linkloom.sources.wiki import Wiki


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each article's in-degree and out-degree, flagging orphans and dead ends."""
    return link_reports.compute_page_degrees(*_load_articles_and_edges(spark, folder))


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return hits.compute_hits(inputs.edges(Wiki(spark, folder)))


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.connected_components(*_load_articles_and_edges(spark, folder))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components of the link graph, flagging rank sinks."""
    return components.strongly_connected_components(
        *_load_articles_and_edges(spark, folder)
    )


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each article's shortest-path distance, in clicks, from the most viewed article."""
    wiki = Wiki(spark, folder)
    articles = inputs.articles(wiki)
    articles_with_views = articles.join(inputs.article_views(wiki), "page_id", "left")
    start_page = top_rows(articles_with_views, 1, "nvl(pageview, 0)", "page_id")
    return distances.compute_click_depth(articles, inputs.edges(wiki), start_page)


def approx_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of pages within three hops of each article."""
    return distances.estimate_reach(*_load_articles_and_edges(spark, folder))


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's top five related articles by co-citation similarity."""
    return cocitation.find_related_articles(inputs.edges(Wiki(spark, folder)))


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each article to a densely linked community, for use as a topic."""
    return communities.detect_communities(*_load_articles_and_edges(spark, folder))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each article as a unit vector; articles close in the graph have a high dot product."""
    return embeddings.compute_link_embeddings(*_load_articles_and_edges(spark, folder))


def approx_distinct_linkers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct pages linking to each title."""
    return sketches.estimate_distinct_linkers(Wiki(spark, folder).links)


def approx_heavy_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles that receive at least 0.1% of all links, with approximate link counts."""
    return sketches.find_heavy_hitters(Wiki(spark, folder).links)


def _load_articles_and_edges(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    wiki = Wiki(spark, folder)
    return inputs.articles(wiki), inputs.edges(wiki)
