"""Queries for PageRank variants and reports on their scores."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import link_lists, pagerank, rank_reports
from linkloom.jobs import ranking
from linkloom.operators import links, markup, redirects
from linkloom.plans.from_tables import rank_articles
from linkloom.queries import inputs
from linkloom.scratch import materialize, new_path
from linkloom.sources.rank_state import parse_rank_state
from linkloom.sources.validation import deduplicate_by_page_id
from linkloom.sources.wiki import Wiki

# Number of PageRank iterations completed when the snapshot was saved.
SAVED_STEP = 5
RANKED_CATEGORIES = 5


def seed_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial PageRank snapshot: each source page with score 1.0 and its targets."""
    return ranking.seed_ranks(spark, inputs.edges(Wiki(spark, folder)), new_path(spark))


def link_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source page's PageRank over ten iterations, saving a snapshot after each."""
    snapshots_path = new_path(spark)
    ranking.seed_ranks(
        spark, inputs.edges(Wiki(spark, folder)), snapshots_path, edge_table=True
    )
    return ranking.run_ranking(spark, snapshots_path).select("page_id", "score")


def link_rank_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume PageRank from the saved snapshot and return the final snapshot."""
    snapshots_path = new_path(spark)
    ranking.restore_snapshot(
        spark, Wiki(spark, folder).stage_lines("ranks"), snapshots_path, SAVED_STEP
    )
    return ranking.run_ranking(spark, snapshots_path)


def link_rank_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the saved pages over the current links, starting from their saved scores.

    Results are sorted by ascending score.
    """
    wiki = Wiki(spark, folder)
    output_path = new_path(spark)
    return ranking.rank_from_scores(
        spark, inputs.edges(wiki), inputs.saved_scores(wiki), output_path
    )


def link_rank_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank until every score changes by less than 0.1, for at most ten iterations."""
    return pagerank.pagerank_until_stable(inputs.edges(Wiki(spark, folder)))


def link_rank_warm_start(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank on the current graph, warm-starting from saved scores to converge faster."""
    wiki = Wiki(spark, folder)
    scores = pagerank.pagerank_until_stable(
        inputs.edges(wiki), inputs.saved_scores(wiki)
    )
    return scores.drop("converged")


def link_rank_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute converged PageRank scores, each within 1% of its true value."""
    return pagerank.pagerank_with_error_bound(inputs.edges(Wiki(spark, folder)))


def link_rank_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank scores that sum to 1 over all articles, including dangling nodes."""
    wiki = Wiki(spark, folder)
    return pagerank.normalized_pagerank(inputs.articles(wiki), inputs.edges(wiki))


def link_rank_through_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with links to redirects resolved to their final articles."""
    wiki = Wiki(spark, folder)
    filtered_links = links.drop_redirect_sources(wiki.links, wiki.redirects)
    title_owners = redirects.resolve_final_owners(wiki.pages, wiki.redirects)
    return pagerank.pagerank(links.resolve_links(filtered_links, title_owners))


def link_rank_view_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank personalized by views, so links from popular articles carry more weight."""
    wiki = Wiki(spark, folder)
    views = inputs.article_views(wiki, "view_count > 0")
    weights = views.selectExpr("page_id", "ln(1 + pageview) AS weight")
    return pagerank.weighted_pagerank(inputs.edges(wiki), weights)


def link_rank_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute topic-sensitive PageRank for each of the largest categories."""
    wiki = Wiki(spark, folder)
    members = materialize(markup.extract_category_members(inputs.article_markup(wiki)))
    largest_categories = markup.get_largest_categories(members, RANKED_CATEGORIES)
    return pagerank.topic_pagerank(inputs.edges(wiki), members, largest_categories)


def rank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Report the score change and remaining rank mass for each of the ten iterations."""
    return pagerank.convergence_trace(inputs.edges(Wiki(spark, folder)))


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty highest-ranked articles."""
    wiki = Wiki(spark, folder)
    return rank_articles(spark, wiki.pages, wiki.links, wiki.redirects, new_path(spark))


def sort_saved_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pages in the saved snapshot with their position, by descending score."""
    return ranking.sort_ranks(
        spark, Wiki(spark, folder).stage_lines("ranks"), new_path(spark)
    )


def name_saved_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Join the saved ranks with article titles."""
    wiki = Wiki(spark, folder)
    output_path = new_path(spark)
    return ranking.name_ranks(
        spark, inputs.articles(wiki), wiki.stage_lines("ranks"), output_path
    )


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank contribution of each link in the saved snapshot."""
    lines = Wiki(spark, folder).stage_lines("ranks")
    return link_lists.compute_contributions(
        deduplicate_by_page_id(parse_rank_state(lines))
    )


def rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 articles whose score changed by the largest factor since it was saved."""
    wiki = Wiki(spark, folder)
    old_scores = inputs.saved_scores(wiki)
    new_scores = inputs.scores(wiki)
    return rank_reports.rank_movers(old_scores, new_scores, inputs.articles(wiki))


def top_rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three pages that contribute the most PageRank to each linked article."""
    edges = materialize(inputs.edges(Wiki(spark, folder)))
    return rank_reports.top_contributors(edges, pagerank.pagerank(edges))


def category_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's size, total PageRank and top-ranked article."""
    wiki = Wiki(spark, folder)
    members = markup.extract_category_members(inputs.article_markup(wiki))
    return rank_reports.category_ranks(members, inputs.scores(wiki))


def underlinked_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 articles with the most views relative to their PageRank."""
    wiki = Wiki(spark, folder)
    return rank_reports.underlinked_articles(
        inputs.article_views(wiki), inputs.scores(wiki)
    )
