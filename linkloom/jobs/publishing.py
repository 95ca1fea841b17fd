"""Jobs that assemble search documents and write them as bulk-load files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.features import build_page_features
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize, run_with_metrics
from linkloom.search.documents import (
    compute_index_changes,
    validate_pages,
    find_rejected_pages,
)
from linkloom.sinks import bulk, outputs
from linkloom.sources import exports, keyed_json, schemas
from linkloom.sources.files import Source, is_table, read_lines, read_table
from linkloom.sources.saved import (
    read_documents,
    read_features,
    read_scores,
    read_texts,
)
from linkloom.sources.tsv import tsv_line
from linkloom.sources.validation import (
    drop_valid_raw_text,
    filter_invalid,
    filter_valid,
)


def join_features(
    spark: SparkSession,
    views: Source,
    texts: Source,
    edits: Source,
    output: str,
    articles: Source | None = None,
    keep_missing: bool = False,
) -> DataFrame:
    """Write each page's text, views and edits as one keyed JSON line to a new folder.

    ``texts`` is either plain text or a page table with raw markup. Raw dumps include redirects, so
    ``articles`` lists the pages to keep. Missing counts default to 0; with ``keep_missing`` they
    are omitted, so that strict publishing rejects the page. Malformed lines in the count files
    are quarantined.
    """
    pages = read_texts(spark, texts)
    if articles is not None:
        pages = skew_safe_join(
            pages, read_table(spark, articles, "page_id bigint"), "page_id", "left_semi"
        )
    count_dfs, invalid_dfs = [], []
    for source, name in ((views, "pageview"), (edits, "editcount")):
        if is_table(spark, source):
            count_dfs.append(read_table(spark, source, f"title string, {name} bigint"))
        else:
            parsed = materialize(
                drop_valid_raw_text(
                    exports.parse_counts(read_lines(spark, source), name)
                )
            )
            count_dfs.append(filter_valid(parsed))
            invalid_dfs.append(filter_invalid(parsed, name))
    features = build_page_features(pages, *count_dfs, fill=None if keep_missing else 0)
    line_expr = keyed_json.keyed_json_line(
        "title", "description", "pageview", "editcount"
    )
    rejected = reduce(DataFrame.union, invalid_dfs) if invalid_dfs else None
    lines = outputs.write_lines(features, line_expr, output, rejected=rejected)
    return keyed_json.parse_keyed_json_unchecked(lines, schemas.FEATURES)


def publish_documents(
    spark: SparkSession,
    features: Source,
    snapshot: Source,
    output: str,
    index: str,
    strict: bool = False,
) -> DataFrame:
    """Write one search document per page as bulk-load files for ``index``.

    Rejected pages are written to ``OUTPUT.rejected`` as id, score and reason in the same pass.
    With ``strict``, pages with a missing count are also rejected.
    """
    inputs = read_features(spark, features), read_scores(spark, snapshot)
    write_documents(*inputs, output, index, strict)
    return read_documents(spark, spark.read.text(output))


def write_documents(
    features: DataFrame,
    scores: DataFrame,
    output: str,
    index: str,
    strict: bool = False,
) -> int:
    """Write the :func:`publish_documents` output from DataFrames and return the document count."""
    value_expr = f"if(reason IS NULL, {bulk.index_lines(index)}, {tsv_line(schemas.REJECTED_PAGES)})"
    routes = {"rejected": outputs.rejected_path(output), "published": output}

    def write(lines: DataFrame) -> None:
        outputs.write_routed(
            lines, "if(reason IS NULL, 'published', 'rejected')", routes, "text"
        )

    pages = validate_pages(features, scores, strict).selectExpr(
        "reason", f"{value_expr} AS value"
    )
    return run_with_metrics(pages, write, documents="count_if(reason IS NULL)")[1][
        "documents"
    ]


def list_rejects(
    spark: SparkSession, features: Source, snapshot: Source, output: str
) -> DataFrame:
    """Write the id, score and reason for every page that strict publishing would reject."""
    rejects = find_rejected_pages(
        read_features(spark, features), read_scores(spark, snapshot), True
    )
    return outputs.write_tsv(rejects, output, replace=True)


def sync_index(
    spark: SparkSession, published: Source, current: Source, output: str, index: str
) -> DataFrame:
    """Write the bulk actions that update the ``published`` documents to match ``current``.

    The changes are also saved to the ``OUTPUT.changes`` table for inspection and returned.
    """
    changes = compute_index_changes(
        read_documents(spark, published), read_documents(spark, current)
    )
    saved_changes = outputs.write_table(
        changes, outputs.side_output_path(output, "changes"), replace=True
    )
    line_expr = (
        f"if(action = 'delete', {bulk.delete_line(index)}, {bulk.index_lines(index)})"
    )
    outputs.write_lines(saved_changes, line_expr, output, replace=True)
    return saved_changes
