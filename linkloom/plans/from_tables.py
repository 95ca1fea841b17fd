"""Pipelines that build the link graph, article rankings and search documents from wiki tables."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph import rank_reports
from linkloom.graph.pagerank import pagerank
from linkloom.jobs.publishing import publish_documents
from linkloom.operators import link_reports
from linkloom.operators.edits import count_edits
from linkloom.operators.features import article_features
from linkloom.operators.links import filter_articles, link_graph
from linkloom.operators.traffic import sum_views_by_title
from linkloom.scratch import cached
from linkloom.sinks import outputs
from linkloom.sources import schemas
from linkloom.sources.files import Source, read_table


def build_link_graph(
    spark: SparkSession, pages: Source, links: Source, redirects: Source, output: str
) -> DataFrame:
    """Write the edge table, and write each cleaning stage's row count to ``OUTPUT.counts``.

    Rows missing an id or title are quarantined with a rejection reason.
    """
    pages, links, redirects = _read_graph_tables(spark, pages, links, redirects)
    with cached(link_reports.tally_links(links)) as link_tally:
        malformed = link_reports.find_malformed_rows(pages, link_tally, redirects)
        graph = link_graph(pages, links, redirects)
        edges = outputs.write_table(graph, output, replace=True, rejected=malformed)
        counts = link_reports.count_rows_by_stage(pages, link_tally, redirects, edges)
        outputs.write_tsv(
            counts, outputs.side_output_path(output, "counts"), replace=True
        )
    return edges


def rank_articles(
    spark: SparkSession,
    pages: Source,
    links: Source,
    redirects: Source,
    output: str,
    k: int = 20,
) -> DataFrame:
    """Rank the full graph and write the top ``k`` articles in order: rank, title, id and score."""
    pages, links, redirects = _read_graph_tables(spark, pages, links, redirects)
    scores = pagerank(link_graph(pages, links, redirects))
    top_articles = rank_reports.top_articles(
        scores, filter_articles(pages, redirects), k
    )
    return outputs.write_tsv(top_articles, output, replace=True)


def build_search_corpus(
    spark: SparkSession,
    pages: Source,
    links: Source,
    redirects: Source,
    pagecounts: Source,
    revisions: Source,
    output: str,
    index: str,
) -> DataFrame:
    """Write the text, rank, views and edits of every article as bulk-load files for ``index``.

    Ranked pages without a document are written to ``OUTPUT.rejected``.
    """
    features = article_features(
        read_table(spark, pages, schemas.PAGES),
        read_table(spark, redirects, schemas.LINKS),
        sum_views_by_title(read_table(spark, pagecounts, schemas.PAGECOUNTS)),
        count_edits(read_table(spark, revisions, schemas.REVISIONS)),
    )
    scores = pagerank(link_graph(*_read_graph_tables(spark, pages, links, redirects)))
    return publish_documents(spark, features, scores, output, index)


def _read_graph_tables(
    spark: SparkSession, pages: Source, links: Source, redirects: Source
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, pages, schemas.PAGE_TITLES, ns="0"),
        read_table(spark, links, schemas.LINKS),
        read_table(spark, redirects, schemas.LINKS),
    )
