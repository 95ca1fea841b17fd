"""Queries that build documents for the search index."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import publishing
from linkloom.operators.edits import count_edits
from linkloom.operators.traffic import sum_views_by_title
from linkloom.plans.from_dumps import index_dumps
from linkloom.plans.from_tables import build_search_corpus
from linkloom.queries import inputs
from linkloom.scratch import new_path
from linkloom.sources.wiki import Wiki

INDEX = "articles"


def join_page_features(spark: SparkSession, folder: str) -> DataFrame:
    """Join each article's plain text with its total views and edit count."""
    wiki = Wiki(spark, folder)
    article_markup = inputs.article_markup(wiki)
    views = sum_views_by_title(wiki.pagecounts)
    edits = count_edits(wiki.revisions)
    return publishing.join_features(
        spark, views, article_markup, edits, new_path(spark)
    )


def publish_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the saved features and ranks as search documents."""
    wiki = Wiki(spark, folder)
    features = wiki.stage_lines("features")
    ranks = wiki.stage_lines("ranks")
    return publishing.publish_documents(spark, features, ranks, new_path(spark), INDEX)


def publish_strict_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish documents only for saved pages that have both view and edit counts."""
    wiki = Wiki(spark, folder)
    features = wiki.stage_lines("features")
    ranks = wiki.stage_lines("ranks")
    return publishing.publish_documents(
        spark, features, ranks, new_path(spark), INDEX, strict=True
    )


def search_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved pages rejected by strict publishing, with the reason."""
    wiki = Wiki(spark, folder)
    features = wiki.stage_lines("features")
    ranks = wiki.stage_lines("ranks")
    return publishing.list_rejects(spark, features, ranks, new_path(spark))


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build search documents for the current wiki, recomputing ranks, views and edits."""
    wiki = Wiki(spark, folder)
    tables = wiki.markup, wiki.links, wiki.redirects, wiki.pagecounts, wiki.revisions
    return build_search_corpus(spark, *tables, new_path(spark), INDEX)


def dump_to_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build search documents using only the raw dumps, traffic logs and edit counts."""
    wiki = Wiki(spark, folder)
    count_exports = wiki.export_lines("traffic"), wiki.export_lines("edits")
    return index_dumps(
        spark, wiki.xml_records, wiki.sql_lines, *count_exports, new_path(spark), INDEX
    )


def search_index_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes that sync the published index with the wiki."""
    published_docs = inputs.saved_documents(Wiki(spark, folder))
    current_docs = search_corpus(spark, folder)
    changes = publishing.sync_index(
        spark, published_docs, current_docs, new_path(spark), INDEX
    )
    return changes.select("page_id", "action", "title", "score")
