"""Queries that clean pages, links and redirects into a graph and report on dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import cleaning, loading
from linkloom.operators import link_reports, redirects
from linkloom.plans.from_tables import build_link_graph
from linkloom.queries import inputs
from linkloom.scratch import new_path
from linkloom.sources.wiki import Wiki


def main_namespace_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links and redirects that target the main namespace."""
    wiki = Wiki(spark, folder)
    return cleaning.keep_main_namespace(
        spark, wiki.links, wiki.redirects, new_path(spark)
    )


def malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages, links and redirects missing an id or title, with the rejection reason."""
    wiki = Wiki(spark, folder)
    output_path = new_path(spark)
    return cleaning.separate_malformed(
        spark, wiki.pages, wiki.links, wiki.redirects, output_path
    )


def remove_redirect_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles: main-namespace pages that have a title and are not redirects."""
    wiki = Wiki(spark, folder)
    return cleaning.remove_redirect_pages(
        spark, wiki.pages, wiki.redirects, new_path(spark)
    )


def remove_redirect_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return links into the main namespace whose source is not a redirect."""
    wiki = Wiki(spark, folder)
    return cleaning.remove_redirect_sources(
        spark, wiki.links, wiki.redirects, new_path(spark)
    )


def remove_redirect_own_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return main-namespace links, excluding those from a redirect to its own target."""
    wiki = Wiki(spark, folder)
    return cleaning.remove_redirect_own_links(
        spark, wiki.links, wiki.redirects, new_path(spark)
    )


def resolve_link_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source and target ids of each exported link whose title is in the XML dump."""
    wiki = Wiki(spark, folder)
    titles_path = new_path(spark)
    loading.extract_titles(spark, wiki.xml_records, titles_path)
    return cleaning.resolve_links(
        spark, wiki.export_lines("links"), titles_path, new_path(spark)
    )


def link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the edge list used for all ranking: links from non-redirect pages to articles."""
    wiki = Wiki(spark, folder)
    return build_link_graph(
        spark, wiki.pages, wiki.links, wiki.redirects, new_path(spark)
    )


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows before and after each cleaning stage."""
    wiki = Wiki(spark, folder)
    link_counts = link_reports.tally_links(wiki.links)
    return link_reports.count_rows_by_stage(
        wiki.pages, link_counts, wiki.redirects, inputs.edges(wiki)
    )


def link_fates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links that become edges, and the dropped links by reason."""
    wiki = Wiki(spark, folder)
    return link_reports.summarize_link_outcomes(wiki.pages, wiki.links, wiki.redirects)


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles whose links, views and edits are attributed to another with the same title."""
    return link_reports.find_title_collisions(inputs.articles(Wiki(spark, folder)))


def wanted_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find linked titles with no matching page, with their link and source page counts."""
    wiki = Wiki(spark, folder)
    return link_reports.find_wanted_titles(wiki.pages, wiki.links, wiki.redirects)


def recover_lost_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Match encoded or miscased titles to articles and report the unattributed links and views."""
    wiki = Wiki(spark, folder)
    tables = wiki.pages, wiki.links, wiki.redirects, wiki.pagecounts
    return cleaning.recover_titles(spark, *tables, new_path(spark))


def resolve_redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each redirect to its final article, or flag it as broken or circular."""
    wiki = Wiki(spark, folder)
    return redirects.resolve_chains(wiki.pages, wiki.redirects)
