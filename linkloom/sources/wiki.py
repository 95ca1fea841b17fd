"""Access to a wiki stored as a directory of Parquet tables, each named ``NAME.parquet``."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.parsing import quote_sql_string
from linkloom.sources import schemas
from linkloom.sources.files import repartition_if_needed


@dataclass
class Wiki:
    """The tables of one wiki, read with explicit schemas.

    Raw files ingested as tables are returned with a single ``value`` column, just as when read
    directly from disk, so the same parsers work on both.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table, which may be a single file or a directory."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def pages(self) -> DataFrame:
        """The current version of every page."""
        return self._read("wiki_pages", schemas.PAGES)

    @cached_property
    def markup(self) -> DataFrame:
        """The rows of :attr:`pages`, repartitioned as needed for parallel text processing."""
        return repartition_if_needed(self.pages, self.path("wiki_pages"))

    @cached_property
    def links(self) -> DataFrame:
        """One row per link, with the source page ID and the target title and namespace."""
        return self._read("page_links", schemas.LINKS)

    @cached_property
    def redirects(self) -> DataFrame:
        """Page redirects, with the same schema as :attr:`links`."""
        return self._read("page_redirects", schemas.LINKS)

    @cached_property
    def pagecounts(self) -> DataFrame:
        """Hourly traffic per site and requested title."""
        return self._read("pagecounts", schemas.PAGECOUNTS)

    @cached_property
    def revisions(self) -> DataFrame:
        """The edit feed, which may contain duplicate revisions."""
        return self._read("page_revisions", schemas.REVISIONS)

    @cached_property
    def namespaces(self) -> DataFrame:
        """The ID and title prefix of each namespace."""
        return self._read("wiki_namespaces", schemas.NAMESPACES)

    @cached_property
    def search_queries(self) -> DataFrame:
        """The fixed set of search queries."""
        return self._read("search_queries", schemas.SEARCH_QUERIES)

    @cached_property
    def judgments(self) -> DataFrame:
        """Relevance judgments for query-page pairs, graded from 0 to 3."""
        return self._read("search_judgments", schemas.JUDGMENTS)

    @cached_property
    def xml_records(self) -> DataFrame:
        """A newer XML page dump, split after each page."""
        records_df = self._read("dump_xml", "xml_text string").toDF("value")
        return repartition_if_needed(records_df, self.path("dump_xml"))

    @cached_property
    def sql_lines(self) -> DataFrame:
        """The SQL dumps of links and redirects for the pages in the newer dump."""
        lines = self._read("dump_sql", "line_text string").toDF("value")
        return repartition_if_needed(lines, self.path("dump_sql"))

    @cached_property
    def site_info(self) -> DataFrame:
        """The site information files published with the dumps, one per row."""
        return self._read("site_info", "json_text string").toDF("value")

    def export_lines(self, kind: str) -> DataFrame:
        """Read a text export delivered with the newer dump: ``links``, ``traffic`` or ``edits``."""
        return self._lines("export_lines", kind)

    def stage_lines(self, kind: str) -> DataFrame:
        """Read the saved output of a previous run: ``ranks`` or ``features``."""
        return self._lines("stage_lines", kind)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _lines(self, table: str, kind: str) -> DataFrame:
        df = self._read(table, "kind string, line_text string")
        return df.where(f"kind = {quote_sql_string(kind)}").selectExpr(
            "line_text AS value"
        )
