"""Extract plain text, headings, categories and anchor text from page markup."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, explode, expr, posexplode

from linkloom.functions import wikitext
from linkloom.functions.parsing import evaluate_once
from linkloom.operators.joins import skew_safe_join

HIDDEN_PREFIXES = wikitext.CATEGORY_PREFIXES + wikitext.FILE_PREFIXES


def strip_markup(
    pages: DataFrame, hidden_prefixes: Sequence[str] = HIDDEN_PREFIXES
) -> DataFrame:
    """Replace the ``wikitext`` column with a plain-text ``description``.

    Templates, tables, footnotes and links with any of ``hidden_prefixes`` are removed, headings
    are numbered, and paragraph and list item breaks are preserved. Requires no shuffle.
    """
    steps = (
        wikitext.unify_spaces,
        wikitext.drop_comments,
        wikitext.drop_notes,
        partial(wikitext.resolve_pairs, hidden=hidden_prefixes),
        wikitext.drop_emphasis,
        wikitext.prepare_lines,
        wikitext.drop_tags,
        wikitext.number_headings,
        wikitext.lay_out,
    )
    for step in steps:
        pages = pages.withColumn("wikitext", step("wikitext"))
    description = evaluate_once(wikitext.decode_entities("wikitext"))
    return pages.withColumn("description", description).drop("wikitext")


def extract_article_texts(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``title`` and ``description`` for each main-namespace page with text."""
    pages_with_text = pages.where("ns = 0 AND wikitext IS NOT NULL")
    return strip_markup(pages_with_text.select("page_id", "title", "wikitext"))


def extract_headings(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``place``, ``level``, ``number`` and ``heading`` for each heading."""
    headings = pages.select("page_id", posexplode(wikitext.headings("wikitext")))
    return headings.selectExpr("page_id", "pos + 1 AS place", "col.*")


def extract_category_members(articles: DataFrame) -> DataFrame:
    """Return one row per ``page_id`` and ``category`` declared in the page's markup."""
    names = explode(wikitext.extract_category_names("wikitext"))
    return articles.select("page_id", names.alias("category"))


def get_largest_categories(members: DataFrame, k: int) -> list[str]:
    """Return the top ``k`` category names by descending member count, breaking ties by name."""
    sizes = members.groupBy("category").count()
    return [row.category for row in sizes.orderBy(desc("count"), "category").take(k)]


def extract_text_links(articles: DataFrame) -> DataFrame:
    """Return ``from_id``, normalized target ``title`` and ``anchor`` for each wikitext link."""
    bodies = articles.select(
        "page_id", explode(wikitext.extract_link_bodies("wikitext")).alias("body")
    )
    target = wikitext.extract_link_target("body")
    return bodies.select(
        expr("page_id AS from_id"),
        target.alias("title"),
        coalesce(wikitext.extract_link_label("body"), target).alias("anchor"),
    )


def aggregate_anchor_texts(articles: DataFrame, owners: DataFrame) -> DataFrame:
    """Count links and distinct source articles per target article and anchor text."""
    anchors = (
        extract_text_links(articles)
        .groupBy("title", "anchor")
        .agg(expr("count(*) AS n_links"), expr("count(DISTINCT from_id) AS n_sources"))
    )
    return skew_safe_join(anchors, owners, "title").select(
        "page_id", "anchor", "n_links", "n_sources"
    )


def compare_edges(
    articles: DataFrame, text_edges: DataFrame, table_edges: DataFrame
) -> DataFrame:
    """Count each article's distinct targets that appear in both edge lists or in only one."""
    tagged_edges = text_edges.selectExpr("*", "true AS is_text").union(
        table_edges.selectExpr("*", "false")
    )
    distinct_edges = tagged_edges.groupBy("src", "dst").agg(
        expr("bool_or(is_text) AS in_text"), expr("bool_or(NOT is_text) AS in_table")
    )
    counts = distinct_edges.groupBy(expr("src AS page_id")).agg(
        expr("count_if(in_text AND in_table) AS in_both"),
        expr("count_if(NOT in_table) AS only_in_text"),
        expr("count_if(NOT in_text) AS only_in_table"),
    )
    return articles.select("page_id").join(counts, "page_id", "left").fillna(0)
