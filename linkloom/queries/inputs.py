"""Input DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame

from linkloom.graph.pagerank import pagerank
from linkloom.operators import links, traffic
from linkloom.search.documents import build_search_documents
from linkloom.sources.saved import read_features, read_scores
from linkloom.sources.wiki import Wiki


def articles(wiki: Wiki) -> DataFrame:
    """Return the ``page_id`` and ``title`` of main-namespace pages that are not redirects."""
    return links.filter_articles(wiki.pages, wiki.redirects).select("page_id", "title")


def article_markup(wiki: Wiki) -> DataFrame:
    """Return the articles with their ``wikitext``."""
    return links.filter_articles(wiki.markup, wiki.redirects)


def owners(wiki: Wiki) -> DataFrame:
    """Map each normalized title to its article."""
    return links.get_title_owners(articles(wiki))


def edges(wiki: Wiki) -> DataFrame:
    """Return the edges of the link graph."""
    return links.link_graph(wiki.pages, wiki.links, wiki.redirects)


def scores(wiki: Wiki) -> DataFrame:
    """Return the link graph's PageRank scores after ten iterations."""
    return pagerank(edges(wiki))


def article_views(wiki: Wiki, predicate: str = "true") -> DataFrame:
    """Return each requested article's ``pageview`` over traffic rows matching a SQL predicate."""
    return traffic.sum_views_by_article(wiki.pagecounts.where(predicate), owners(wiki))


def saved_scores(wiki: Wiki) -> DataFrame:
    """Read the PageRank scores saved by a previous run."""
    return read_scores(wiki.spark, wiki.stage_lines("ranks"))


def saved_features(wiki: Wiki) -> DataFrame:
    """Read the page features saved by a previous run."""
    return read_features(wiki.spark, wiki.stage_lines("features"))


def saved_documents(wiki: Wiki) -> DataFrame:
    """Build search documents from the saved features and scores."""
    return build_search_documents(saved_features(wiki), saved_scores(wiki))
