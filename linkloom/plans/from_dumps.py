"""Pipelines that build a search index or refresh a stored wiki's ranks from raw dump files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph.pagerank import pagerank
from linkloom.jobs import merging
from linkloom.jobs.publishing import write_documents
from linkloom.operators.features import article_features
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.links import filter_articles, link_graph
from linkloom.operators.traffic import sum_views_by_title
from linkloom.operators.versions import newest_of_repeated
from linkloom.plans.stages import StageCache
from linkloom.scratch import materialized
from linkloom.session import run_concurrently
from linkloom.sinks import outputs
from linkloom.sources import exports, page_dump, sql_dump
from linkloom.sources.files import Source, read_lines
from linkloom.sources.saved import read_documents


def index_dumps(
    spark: SparkSession,
    xml_dump: Source,
    sql_dumps: Source,
    traffic_logs: Source,
    edit_counts: Source,
    work_folder: str,
    index: str,
) -> DataFrame:
    """Build bulk-load files in ``WORK_FOLDER/bulk`` from raw dumps, logs and edit counts.

    Each stage is persisted in the work folder alongside its rejected records, and ``report`` lists
    their row counts. To resume an interrupted run, rerun with the same arguments.
    """
    stages = StageCache(spark, work_folder)
    inputs = {
        "page_records": page_dump.parse_pages(page_dump.read_records(spark, xml_dump)),
        "sql_rows": sql_dump.parse_statements(
            sql_dump.read_statements(spark, sql_dumps)
        ),
        "traffic": exports.parse_traffic(read_lines(spark, traffic_logs)),
        "edit_counts": exports.parse_counts(
            read_lines(spark, edit_counts), "editcount"
        ),
    }
    records, sql_rows, traffic, edits = run_concurrently(
        spark,
        *(partial(stages.parsed, name, parsed) for name, parsed in inputs.items())
    )
    links, redirects = (
        sql_dump.filter_table_rows(sql_rows, table) for table in sql_dump.TABLES
    )
    # Few pages have duplicate records, so persist only those to avoid storing all the text twice.
    deduplicated = stages.table("repeated_pages", partial(newest_of_repeated, records))
    pages = skew_safe_join(
        records, deduplicated.select("page_id"), "page_id", "left_anti"
    ).union(deduplicated)
    build_features = partial(
        article_features, pages, redirects, sum_views_by_title(traffic), edits
    )
    edges, features = run_concurrently(
        spark,
        partial(stages.table, "edges", partial(link_graph, pages, links, redirects)),
        partial(stages.table, "features", build_features),
    )
    scores = stages.table("ranks", partial(pagerank, edges))
    publish = partial(write_documents, features, scores, index=index)
    documents = stages.files("bulk", publish, partial(read_documents, spark))
    outputs.write_tsv(stages.report(), stages.path("report"), replace=True)
    return documents


def refresh_ranks(
    spark: SparkSession,
    store: str,
    xml_dump: Source,
    sql_dumps: Source,
    delivery: str,
    output: str,
) -> DataFrame:
    """Merge a newer dump into a store and publish each article's id, title and recomputed score.

    The previous ranks stay in place until the new ones are complete. An interrupted run is safe to
    retry because merges are idempotent: a table skips a delivery it has already applied.
    """
    with materialized(spark, sql_dump.read_parsed(spark, sql_dumps)) as sql_rows:
        pages, links = run_concurrently(
            spark,
            partial(merging.merge_pages, spark, xml_dump, store, delivery),
            partial(merging.merge_links, spark, sql_rows, store, delivery),
        )
        redirects = merging.merge_redirects(spark, sql_rows, store, delivery)
    scores = pagerank(link_graph(pages, links, redirects))
    titles = filter_articles(pages, redirects).select("page_id", "title")
    ranked = titles.join(scores, "page_id", "left").fillna({"score": 0.0})
    return outputs.write_table(ranked, output, replace=True)
