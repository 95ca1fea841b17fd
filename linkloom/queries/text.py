"""Queries that extract text, headings, templates and links from page markup."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import searching
from linkloom.operators import links, markup
from linkloom.queries import inputs
from linkloom.scratch import new_path
from linkloom.sources.wiki import Wiki


def article_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible plain text of each main-namespace page."""
    return markup.extract_article_texts(Wiki(spark, folder).markup).drop("title")


def article_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the numbered table of contents of each main-namespace page."""
    return markup.extract_headings(
        links.filter_main_namespace(Wiki(spark, folder).markup)
    )


def extract_template_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract field names and values from all templates in articles, including nested ones."""
    wiki = Wiki(spark, folder)
    return searching.extract_template_fields(
        spark, wiki.markup, wiki.redirects, new_path(spark)
    )


def anchor_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the anchor texts of links to each article, for use as search aliases."""
    wiki = Wiki(spark, folder)
    return markup.aggregate_anchor_texts(
        inputs.article_markup(wiki), inputs.owners(wiki)
    )


def link_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each article's link targets found in its text, in the link table, or in both."""
    wiki = Wiki(spark, folder)
    text_links = markup.extract_text_links(inputs.article_markup(wiki))
    text_edges = links.resolve_links(text_links, inputs.owners(wiki))
    return markup.compare_edges(inputs.articles(wiki), text_edges, inputs.edges(wiki))
