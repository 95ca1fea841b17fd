"""Split parser output into valid and invalid records.

Every parser returns one row per record, with ``ok`` or an error code in ``status`` and the raw
text in ``record``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.functions.parsing import quote_sql_string
from linkloom.operators.joins import skew_safe_join

_RECORDS_MATCH_SQL = "min(xxhash64(record)) = max(xxhash64(record)) AS agreed"


def filter_valid(parsed_df: DataFrame) -> DataFrame:
    """Return the typed columns of valid records."""
    return parsed_df.where("status = 'ok'").drop("status", "record")


def filter_invalid(parsed_df: DataFrame, source: str | None = None) -> DataFrame:
    """Return ``source`` (if given), ``reason`` and ``record`` for invalid records."""
    source_cols = [] if source is None else [f"{quote_sql_string(source)} AS source"]
    return parsed_df.where("status <> 'ok'").selectExpr(
        *source_cols, "status AS reason", "record"
    )


def drop_valid_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``record`` to null for valid rows, retaining raw text only for invalid rows."""
    return parsed_df.withColumn("record", expr("if(status = 'ok', NULL, record)"))


def deduplicate_by_page_id(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid records by ``page_id``, dropping IDs that have conflicting records."""
    value_cols = [
        name
        for name in parsed_df.columns
        if name not in ("status", "record", "page_id")
    ]
    agg_exprs = [expr(f"any_value({name}) AS {name}") for name in value_cols]
    pages_df = (
        parsed_df.where("status = 'ok'")
        .groupBy("page_id")
        .agg(expr(_RECORDS_MATCH_SQL), *agg_exprs)
    )
    return pages_df.where("agreed").drop("agreed")


def filter_invalid_or_conflicting(parsed_df: DataFrame) -> DataFrame:
    """Return ``reason`` and ``record`` for each line rejected by :func:`deduplicate_by_page_id`."""
    valid_df = parsed_df.where("status = 'ok'")
    conflicting_ids_df = (
        valid_df.groupBy("page_id").agg(expr(_RECORDS_MATCH_SQL)).where("NOT agreed")
    )
    conflicting_rows_df = skew_safe_join(
        valid_df, conflicting_ids_df, "page_id", "left_semi"
    )
    return filter_invalid(parsed_df).union(
        conflicting_rows_df.selectExpr("'conflicting_id'", "record")
    )
