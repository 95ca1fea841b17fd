"""Read valid rows from upstream job outputs stored as text files or tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from linkloom.functions.parsing import STRICT_JSON_OPTIONS
from linkloom.sources import schemas
from linkloom.sources.files import Source, is_table, read_lines, read_table
from linkloom.sources.keyed_json import parse_features, parse_texts
from linkloom.sources.rank_state import parse_rank_state
from linkloom.sources.validation import deduplicate_by_page_id, filter_valid


def read_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``page_id`` and ``score`` from a rank snapshot or a table."""
    if is_table(spark, source):
        return read_table(spark, source, schemas.SCORES)
    return deduplicate_by_page_id(parse_rank_state(read_lines(spark, source))).select(
        "page_id", "score"
    )


def read_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Read plain text records from keyed JSON lines or a table, without deduplicating pages.

    For a page table, return the ``wikitext`` of its main-namespace pages instead.
    """
    if not is_table(spark, source):
        return filter_valid(parse_texts(read_lines(spark, source)))
    df = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    if "description" in df.columns:
        return read_table(spark, df, schemas.TEXTS)
    return df.where("ns = 0 AND wikitext IS NOT NULL").select(
        "page_id", "title", "wikitext"
    )


def read_features(spark: SparkSession, source: Source) -> DataFrame:
    """Read page features from keyed JSON lines or a table."""
    if is_table(spark, source):
        return read_table(spark, source, schemas.FEATURES)
    return deduplicate_by_page_id(parse_features(read_lines(spark, source)))


def read_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read search documents from bulk files or a table."""
    if is_table(spark, source):
        return read_table(spark, source, schemas.DOCUMENTS)
    document_lines = read_lines(spark, source).where(
        """startswith(value, '{"page_id":')"""
    )
    return document_lines.select(
        inline(array(from_json("value", schemas.DOCUMENTS, STRICT_JSON_OPTIONS)))
    )
