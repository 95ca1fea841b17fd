"""Build the directed article graph from pages, links and redirects.

Titles are matched exactly after replacing underscores with spaces. This module drops redirects
without resolving them; see :mod:`linkloom.operators.redirects` for redirect resolution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linkloom.functions.text import normalize_title
from linkloom.operators.joins import skew_safe_join, sized


def filter_main_namespace(df: DataFrame) -> DataFrame:
    """Keep pages in the main namespace, or links and redirects that target it."""
    return df.where("ns = 0")


def normalize_titles(df: DataFrame) -> DataFrame:
    """Normalize the ``title`` column for matching."""
    return df.withColumn("title", normalize_title())


def row_status(id_column: str) -> Column:
    """Label a page, link or redirect ``missing_id``, ``missing_title`` (null/empty) or ``ok``."""
    return expr(
        f"""CASE WHEN {id_column} IS NULL THEN 'missing_id'
                           WHEN title IS NULL OR title = '' THEN 'missing_title' ELSE 'ok' END"""
    )


def filter_main_links(links: DataFrame) -> DataFrame:
    """Return ``from_id`` and ``title`` of well-formed links or redirects to the main namespace."""
    return links.where("ns = 0 AND from_id IS NOT NULL AND title <> ''").drop("ns")


def filter_titled_pages(pages: DataFrame) -> DataFrame:
    """Keep main-namespace pages with a non-empty title, including redirects."""
    return pages.where("ns = 0 AND title <> ''")


def get_redirect_ids(redirects: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Return the distinct ids of pages that redirect to the main namespace, as ``id_column``."""
    ids = redirects.where("ns = 0 AND from_id IS NOT NULL").selectExpr(
        f"from_id AS {id_column}"
    )
    return ids.distinct()


def filter_articles(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Keep titled main-namespace pages that are not redirects, preserving all columns."""
    return filter_titled_pages(pages).join(
        get_redirect_ids(redirects), "page_id", "left_anti"
    )


def get_title_owners(pages: DataFrame) -> DataFrame:
    """Map each normalized ``title`` to its owner, the highest ``page_id`` with that title."""
    return pages.groupBy(normalize_title().alias("title")).agg(
        expr("max(page_id) AS page_id")
    )


def drop_redirect_sources(links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``from_id`` and ``title`` of main-namespace links whose source is not a redirect."""
    return skew_safe_join(
        filter_main_links(links),
        get_redirect_ids(redirects, "from_id"),
        "from_id",
        "left_anti",
    )


def drop_redirect_own_links(
    links: DataFrame, redirects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return main-namespace links, excluding those from a redirect to its own target.

    Also return the distinct titles of the dropped links. Titles are normalized in both results.
    """
    candidates = normalize_titles(filter_main_links(links))
    redirect_targets = sized(normalize_titles(filter_main_links(redirects)).distinct())
    retained_links = skew_safe_join(
        candidates, redirect_targets, ["from_id", "title"], "left_anti"
    )
    dropped_links = skew_safe_join(
        candidates, redirect_targets, ["from_id", "title"], "left_semi"
    )
    return retained_links, sized(
        dropped_links.selectExpr("title", "true AS title_lost_link").distinct()
    )


def resolve_links(links: DataFrame, owners: DataFrame) -> DataFrame:
    """Resolve links matching ``owners`` to ``(src, dst)`` edges; keep duplicates and self-links."""
    normalized_links = links.select(
        expr("from_id AS src"), normalize_title().alias("title")
    )
    return skew_safe_join(normalized_links, sized(owners), "title").selectExpr(
        "src", "page_id AS dst"
    )


def link_graph(pages: DataFrame, links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Build the edge list used for all ranking: links from any non-redirect page to an article."""
    owners = get_title_owners(filter_articles(pages, redirects))
    return resolve_links(drop_redirect_sources(links, redirects), owners)
