"""Jobs that clean pages, links and redirects before the link graph is built.

TSV inputs may omit the namespace, as the outputs of these jobs do; it then defaults to 0.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import links as link_operators
from linkloom.operators import lost_titles, traffic
from linkloom.operators.joins import skew_safe_join
from linkloom.session import run_concurrently
from linkloom.sinks import outputs
from linkloom.sources import exports, schemas
from linkloom.sources.files import Source, read_lines, read_table
from linkloom.sources.validation import filter_invalid, filter_valid


def keep_main_namespace(
    spark: SparkSession, links: Source, redirects: Source, output: str
) -> DataFrame:
    """Write the links and redirects that target the main namespace to two new tables.

    The tables are ``OUTPUT/page_links`` and ``OUTPUT/page_redirects``. Returns their union, with
    ``source_table`` as the first column.
    """

    def filter_and_write(table: str, source: Source) -> DataFrame:
        rows = link_operators.filter_main_namespace(
            read_table(spark, source, schemas.LINKS)
        )
        written = outputs.write_table(rows, f"{output}/{table}")
        return written.selectExpr(f"'{table}' AS source_table", "from_id", "title")

    writes = partial(filter_and_write, "page_links", links), partial(
        filter_and_write, "page_redirects", redirects
    )
    return reduce(DataFrame.union, run_concurrently(spark, *writes))


def tag_namespaces(
    spark: SparkSession, views: Source, namespaces: Source, output: str
) -> DataFrame:
    """Write the view totals to a new table, deriving each title's namespace from its prefix."""
    totals = read_table(spark, views, schemas.VIEW_TOTALS)
    tagged = traffic.tag_namespaces(
        traffic.sum_per_title(totals, "pageview", "pageview"),
        read_table(spark, namespaces, schemas.NAMESPACES),
    )
    return outputs.write_table(tagged, output)


def separate_malformed(
    spark: SparkSession, pages: Source, links: Source, redirects: Source, output: str
) -> DataFrame:
    """Copy the three tables into ``OUTPUT``, quarantining the rows without an id or a title.

    Returns the quarantined rows with their ``source_table`` and ``reason``.
    """

    def validate_and_write(
        table: str, source: Source, schema: str, id_column: str
    ) -> DataFrame:
        rows = read_table(spark, source, schema)
        rows_with_status = rows.withColumn(
            "status", link_operators.row_status(id_column)
        )
        written = outputs.write_parsed_table(rows_with_status, f"{output}/{table}")
        rejected = written.where("status <> 'ok'").withColumnRenamed("status", "reason")
        return rejected.selectExpr(
            f"'{table}' AS source_table",
            f"{id_column} AS page_id",
            "title",
            "ns",
            "reason",
        )

    malformed = run_concurrently(
        spark,
        partial(validate_and_write, "wiki_pages", pages, schemas.PAGES, "page_id"),
        partial(validate_and_write, "page_links", links, schemas.LINKS, "from_id"),
        partial(
            validate_and_write, "page_redirects", redirects, schemas.LINKS, "from_id"
        ),
    )
    return reduce(DataFrame.union, malformed)


def remove_redirect_pages(
    spark: SparkSession, pages: Source, redirects: Source, output: str
) -> DataFrame:
    """Write the id and title of each article (a main-namespace page that is not a redirect)."""
    articles = link_operators.filter_articles(
        read_table(spark, pages, schemas.PAGE_TITLES, ns="0"),
        _read_links(spark, redirects),
    )
    return outputs.write_tsv(articles.select("page_id", "title"), output, replace=True)


def remove_redirect_sources(
    spark: SparkSession, links: Source, redirects: Source, output: str
) -> DataFrame:
    """Write the links into the main namespace whose source is not a redirect page."""
    filtered_links = link_operators.drop_redirect_sources(
        _read_links(spark, links), _read_links(spark, redirects)
    )
    return outputs.write_tsv(filtered_links, output, replace=True)


def remove_redirect_own_links(
    spark: SparkSession,
    links: Source,
    redirects: Source,
    output: str,
    only_losers: bool = False,
) -> DataFrame:
    """Write the main-namespace links, excluding the link from each redirect to its own target.

    ``only_losers`` limits the output to links whose target title had a link removed. The returned
    rows flag these with ``title_lost_link``.
    """
    filtered_links, affected_titles = link_operators.drop_redirect_own_links(
        _read_links(spark, links), _read_links(spark, redirects)
    )
    output_links = (
        skew_safe_join(filtered_links, affected_titles, "title", "left_semi")
        if only_losers
        else filtered_links
    )
    written = outputs.write_tsv(output_links, output, replace=True)
    return skew_safe_join(written, affected_titles, "title", "left").fillna(
        {"title_lost_link": False}
    )


def resolve_links(
    spark: SparkSession,
    links: Source,
    titles: Source,
    output: str,
    cleaned: bool = False,
) -> DataFrame:
    """Join TSV links to titles and write source and target ids to a new directory.

    Links need a namespace field unless they are ``cleaned``, the output of an earlier job.
    Malformed lines from either input are quarantined and excluded from the join.
    """
    outputs.require_absent(spark, output)
    link_rows = exports.parse_links(read_lines(spark, links), with_ns=not cleaned)
    title_rows = exports.parse_titles(read_lines(spark, titles))
    title_lookup = link_operators.get_title_owners(filter_valid(title_rows))
    edges = link_operators.resolve_links(
        link_operators.filter_main_namespace(filter_valid(link_rows)), title_lookup
    )
    rejected = filter_invalid(link_rows, "links").union(
        filter_invalid(title_rows, "titles")
    )
    return outputs.write_tsv(edges, output, rejected=rejected)


def recover_titles(
    spark: SparkSession,
    pages: Source,
    links: Source,
    redirects: Source,
    pagecounts: Source,
    output: str,
) -> DataFrame:
    """Write a table mapping misspelt titles in links and traffic to their intended articles."""
    recovered = lost_titles.recover_titles(
        read_table(spark, pages, schemas.PAGE_TITLES, ns="0"),
        _read_links(spark, links),
        _read_links(spark, redirects),
        read_table(spark, pagecounts, schemas.PAGECOUNTS),
    )
    return outputs.write_table(recovered, output, replace=True)


def _read_links(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, schemas.LINKS, ns="0")
