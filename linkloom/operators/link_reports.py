"""Data quality reports on link cleaning and on gaps in the resulting graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linkloom.functions.text import normalize_title
from linkloom.operators.copies import replicate_rows
from linkloom.operators.joins import skew_safe_join, sized
from linkloom.operators.links import (
    drop_redirect_sources,
    normalize_titles,
    get_redirect_ids,
    row_status,
    get_title_owners,
    filter_titled_pages,
)


def tally_links(links: DataFrame) -> DataFrame:
    """Pre-aggregate links into ``copies`` counts, using a placeholder title for well-formed links.

    This leaves roughly one row per source page, which is all the two reports below need.
    """
    title = (
        when(row_status("from_id") == "ok", "any")
        .otherwise(col("title"))
        .alias("title")
    )
    return links.groupBy("from_id", title, "ns").agg(F.expr("count(*) AS copies"))


def find_malformed_rows(
    pages: DataFrame, link_tally: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return rows missing an id or title from all three tables, with ``source_table`` first."""
    malformed_links = replicate_rows(link_tally.where(row_status("from_id") != "ok"))

    def select_malformed(table_name: str, df: DataFrame, id_column: str) -> DataFrame:
        malformed = df.withColumn("reason", row_status(id_column)).where(
            "reason <> 'ok'"
        )
        return malformed.selectExpr(
            f"'{table_name}' AS source_table",
            f"{id_column} AS page_id",
            "title",
            "ns",
            "reason",
        )

    return (
        select_malformed("wiki_pages", pages, "page_id")
        .union(select_malformed("page_links", malformed_links, "from_id"))
        .union(select_malformed("page_redirects", redirects, "from_id"))
    )


def count_rows_by_stage(
    pages: DataFrame, link_tally: DataFrame, redirects: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``stage`` and ``n_rows`` before and after each cleaning step leading to ``edges``."""
    flagged_pages = pages.join(_redirect_flags(redirects, "page_id"), "page_id", "left")
    flagged_links = skew_safe_join(
        link_tally, _redirect_flags(redirects, "from_id"), "from_id", "left"
    )
    is_valid_link = (
        "ns = 0 AND from_id IS NOT NULL AND title <> '' AND is_redirect IS NULL"
    )
    page_counts = _count_stages(
        flagged_pages,
        pages="count(*)",
        main_pages="count_if(ns = 0)",
        articles="count_if(ns = 0 AND title <> '' AND is_redirect IS NULL)",
    )
    link_counts = _count_stages(
        flagged_links,
        links="sum(copies)",
        main_links="sum(copies) FILTER (WHERE ns = 0)",
        kept_links=f"sum(copies) FILTER (WHERE {is_valid_link})",
    )
    redirect_counts = _count_stages(
        redirects, redirects="count(*)", main_redirects="count_if(ns = 0)"
    )
    edge_counts = _count_stages(
        edges.groupBy("src").count(), edges="sum(count)", ranked_pages="count(*)"
    )
    return page_counts.union(link_counts).union(redirect_counts).union(edge_counts)


def summarize_link_outcomes(
    pages: DataFrame, links: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Classify every link by outcome (``fate``), counting the links and source pages of each."""
    flagged_pages = filter_titled_pages(pages).join(
        _redirect_flags(redirects, "page_id"), "page_id", "left"
    )
    titles = flagged_pages.groupBy(normalize_title().alias("title")).agg(
        F.expr("bool_or(is_redirect IS NULL) AS is_article")
    )
    flagged_links = skew_safe_join(
        links, _redirect_flags(redirects, "from_id"), "from_id", "left"
    )
    outcome = F.expr("""
        CASE WHEN from_id IS NULL OR ns IS NULL OR nvl(title, '') = '' THEN 'malformed'
             WHEN ns <> 0 THEN 'other_namespace'
             WHEN is_redirect THEN 'from_redirect'
             WHEN is_article THEN 'edge'
             WHEN NOT is_article THEN 'to_redirect'
             ELSE 'unknown_target' END AS fate
    """)
    links_with_targets = skew_safe_join(
        normalize_titles(flagged_links), sized(titles), "title", "left"
    )
    return links_with_targets.groupBy(outcome).agg(
        F.expr("count(*) AS n_links"), F.expr("count(DISTINCT from_id) AS n_sources")
    )


def find_wanted_titles(
    pages: DataFrame, links: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return linked titles that match no main-namespace page, with link and source page counts."""
    normalized_links = normalize_titles(drop_redirect_sources(links, redirects))
    unmatched = skew_safe_join(
        normalized_links,
        sized(get_title_owners(filter_titled_pages(pages))),
        "title",
        "left_anti",
    )
    return unmatched.groupBy("title").agg(
        F.expr("count(*) AS n_links"), F.expr("count(DISTINCT from_id) AS n_sources")
    )


def find_title_collisions(articles: DataFrame) -> DataFrame:
    """Return articles whose links, views and edits go to ``winner_id`` due to a shared title."""
    normalized = articles.select(
        "page_id", "title", normalize_title().alias("normal_title")
    )
    owners = normalized.groupBy("normal_title").agg(
        F.expr("max(page_id) AS winner_id"), F.expr("count(*) AS bearers")
    )
    duplicate_titles = owners.where("bearers > 1").drop("bearers")
    return skew_safe_join(normalized, duplicate_titles, "normal_title").where(
        "page_id <> winner_id"
    )


def compute_page_degrees(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each article's in-degree and out-degree, and flag orphan and dead-end pages."""
    endpoints = (
        edges.groupBy("src", "dst")
        .count()
        .selectExpr(
            "stack(2, dst, count, 0L, src <> dst, src, 0L, count, false)"
            " AS (page_id, incoming, outgoing, from_other)"
        )
    )
    degrees = endpoints.groupBy("page_id").agg(
        F.expr("sum(incoming) AS in_links"),
        F.expr("sum(outgoing) AS out_links"),
        F.expr("count_if(from_other) AS linking_pages"),
    )
    article_degrees = (
        articles.select("page_id").join(degrees, "page_id", "left").fillna(0)
    )
    return article_degrees.selectExpr(
        "*", "linking_pages = 0 AS is_orphan", "out_links = 0 AS is_dead_end"
    )


def _redirect_flags(redirects: DataFrame, id_column: str) -> DataFrame:
    return get_redirect_ids(redirects, id_column).selectExpr(
        id_column, "true AS is_redirect"
    )


def _count_stages(df: DataFrame, **count_exprs: str) -> DataFrame:
    """Evaluate all count expressions in a single pass over ``df``, returning one row per stage."""
    entries = ", ".join(
        f"'{stage}', nvl({expr}, 0)" for stage, expr in count_exprs.items()
    )
    counts = df.selectExpr(f"map({entries}) AS counts")
    return counts.selectExpr("explode(counts) AS (stage, n_rows)")
