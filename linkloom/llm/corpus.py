"""Helpers for preparing input documents and partitioning them across tasks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, max_by, pmod, struct, xxhash64

from linkloom.operators.joins import sized

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_MIN_BYTES_PER_TASK = 512 * 1024


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the full row with the lexicographically greatest text for each ``doc_id``.

    Empty text takes precedence over null. Ties are broken by the greatest JSON encoding of the
    other columns, so a retried task picks the same row. Rows with a null id are dropped.
    Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.where("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    sort_key = expr(
        "struct(string(text) AS text, to_json(struct(* EXCEPT (text))) AS others)"
    )
    max_row = max_by(struct("*"), sort_key)
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``excluded_docs``."""
    excluded_ids = sized(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def total_bytes(texts: DataFrame, row_overhead: int = 64) -> int:
    """Return the total text size in bytes, plus a per-row overhead to account for short texts."""
    return texts.selectExpr(
        f"nvl(sum(octet_length(text) + {row_overhead}L), 0)"
    ).first()[0]


def estimate_task_count(df: DataFrame, n_bytes: int, bytes_per_task: int) -> int:
    """Return a task count that respects ``bytes_per_task`` and uses all cores given enough data."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(n_bytes / bytes_per_task),
        min(cores, n_bytes // _MIN_BYTES_PER_TASK),
    )


def assign_block(n_blocks: int, *columns: str) -> Column:
    """Hash ``columns`` to a deterministic ``block`` number in ``[0, n_blocks)``."""
    return pmod(xxhash64(*columns), lit(n_blocks)).cast("int").alias("block")
