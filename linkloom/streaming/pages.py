"""Streaming job that indexes article text from XML page records, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.markup import strip_markup
from linkloom.operators.versions import get_latest_pages
from linkloom.scratch import materialized
from linkloom.sinks.keyed_table import KeyedTable
from linkloom.sources import framing, page_dump, schemas
from linkloom.sources.files import is_table, repartition_if_needed
from linkloom.sources.validation import filter_invalid, filter_valid
from linkloom.streaming.batches import (
    FILES_PER_BATCH,
    read_file_stream,
    run_until_caught_up,
    create_upsert_writer,
)

ARTICLES = "page_id bigint, title string, description string, edited_at timestamp"

_NEWEST = f"{schemas.PAGES}, digest binary"
_DIGEST = "unhex(sha2(to_json(struct(wikitext, ns)), 256)) AS digest"
_VERSION = "struct(edited_at, title)"
_IS_ARTICLE = (
    r"ns = 0 AND wikitext IS NOT NULL AND NOT left(wikitext, 9) RLIKE '(?i)#REDIRECT'"
)


def stream_page_index(
    spark: SparkSession,
    records: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    buckets: int = 16,
) -> DataFrame:
    """Maintain the title and plain text of each page whose latest record is an article.

    ``records`` contains XML dump files, or Parquet files with one record per row in ``xml_text``.
    The ``FOLDER/newest`` table stores rejected records and the latest record for each page, so a
    stale record cannot restore a deleted article. Pages are hash-partitioned into ``buckets``, and
    each micro-batch compacts only the buckets containing its pages. Use about one bucket per 100 MB
    of text, and do not change the bucket count for an existing folder.
    """
    bucket_expr = f"pmod(xxhash64(page_id), {int(buckets)})"
    latest_table = KeyedTable(
        spark, f"{folder}/newest", _NEWEST, ["page_id"], bucket_expr
    )
    table = KeyedTable(spark, f"{folder}/articles", ARTICLES, ["page_id"], bucket_expr)
    is_parquet = is_table(spark, records)

    def index_batch(batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = repartition_if_needed(
            batch_df if is_parquet else framing.extract_records(batch_df), records
        )
        with materialized(spark, page_dump.parse_pages(incoming_df)) as parsed_df:
            with materialized(
                spark, _find_upsert_candidates(filter_valid(parsed_df), latest_table)
            ) as candidates_df:
                latest_table.upsert(
                    _news(candidates_df, latest_table),
                    batch_id,
                    rejected=filter_invalid(parsed_df),
                )
        pages_df = latest_table.read_batch(batch_id).selectExpr(
            "*", f"{_IS_ARTICLE} AS is_article"
        )
        table.upsert(strip_markup(pages_df), batch_id, remove_if="NOT is_article")

    if is_parquet:
        stream_df = read_file_stream(
            spark, records, "xml_text string", files_per_batch
        ).toDF("value")
    else:
        options = {"format": "text", "lineSep": framing.PAGE_START}
        fragments_df = read_file_stream(
            spark, records, "value string", files_per_batch, **options
        )
        stream_df = framing.add_file_location(fragments_df)
    run_until_caught_up(
        create_upsert_writer(stream_df, table, f"{folder}/checkpoint", index_batch)
    )
    return table.read()


def _find_upsert_candidates(incoming_df: DataFrame, newest: KeyedTable) -> DataFrame:
    """Return each page's latest incoming record if it is new or may replace the stored record.

    ``is_tied`` flags records that match the stored timestamp and title but have a different digest.
    Only these fields are compared, so stored text is never read, even for duplicate records.
    """
    versions_df = newest.read(newest.parts_of(incoming_df)).selectExpr(
        "page_id", f"{_VERSION} AS stored", "digest AS stored_digest"
    )
    joined_df = (
        get_latest_pages(incoming_df)
        .selectExpr("*", _DIGEST)
        .join(versions_df, "page_id", "left")
    )
    is_tied = f"{_VERSION} <=> stored AND NOT digest <=> stored_digest AS is_tied"
    return joined_df.selectExpr("*", is_tied).where(
        f"stored IS NULL OR {_VERSION} > stored OR is_tied"
    )


def _news(compared: DataFrame, newest: KeyedTable) -> DataFrame:
    """Return the records to upsert, using stored text only to break ties on timestamp and title."""
    columns = list(schemas.parse_field_types(_NEWEST))
    tied_df, newer_df = (
        compared.where(condition).select(columns)
        for condition in ("is_tied", "NOT is_tied")
    )
    stored_df = newest.read(newest.parts_of(tied_df)).join(
        tied_df.select("page_id"), "page_id", "left_semi"
    )
    return newer_df.union(
        get_latest_pages(tied_df.union(stored_df)).selectExpr("*", _DIGEST)
    )
