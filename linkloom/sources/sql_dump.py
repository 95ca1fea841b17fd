"""Parse MySQL dumps of the link and redirect tables as text, without loading a database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.functions.parsing import cast_if_matches, quote_sql_string
from linkloom.sources.files import Source, repartition_if_needed

TABLES = ("pagelinks", "redirect")

_STRING_PATTERN = r"'(?:[^'\\]++|\\.)*+'"
# Each match is anchored to the end of the previous one, so parentheses in a truncated string
# cannot start a tuple. Possessive quantifiers avoid backtracking and stack overflow on long lines.
_TUPLE_PATTERN = rf"(?s)\G[^(]*+\(((?:[^)']++|{_STRING_PATTERN})*+)\)"
_VALUE_PATTERN = rf"(?s)\G((?:[^,']++|{_STRING_PATTERN})*+),"


def read_statements(spark: SparkSession, sources: Source | Sequence[str]) -> DataFrame:
    """Read lines from plain or gzip dumps at one or more paths into the ``value`` column."""
    if isinstance(sources, DataFrame):
        return sources
    first_path, *other_paths = [sources] if isinstance(sources, str) else sources
    lines = repartition_if_needed(spark.read.text(first_path), first_path)
    return lines.union(read_statements(spark, other_paths)) if other_paths else lines


def parse_statements(lines: DataFrame) -> DataFrame:
    """Parse each complete INSERT tuple into ``source_table``, ``from_id``, ``title`` and ``ns``.

    Both tables start with the page ID, target namespace and target title. NULLs, missing values
    and malformed numbers become null, and these rows still have status ``ok``. A truncated
    statement produces one additional row with status ``cut_off``.
    """
    table_cases = " ".join(
        f"WHEN startswith(value, 'INSERT INTO `{table}` VALUES') THEN '{table}'"
        for table in TABLES
    )
    inserts_df = lines.selectExpr(
        f"CASE {table_cases} END AS source_table", "value"
    ).dropna()
    tuples_expr = f"regexp_extract_all(value, {quote_sql_string(_TUPLE_PATTERN)}, 1)"
    truncated_expr = "if(endswith(rtrim(value), ');'), NULL, array(value))"
    records_df = inserts_df.selectExpr(
        "source_table",
        f"stack(2, 'ok', {tuples_expr}, 'cut_off', {truncated_expr}) AS (status, records)",
    ).selectExpr("source_table", "status", "explode(records) AS record")
    fields_expr = f"regexp_extract_all(concat(record, ','), {quote_sql_string(_VALUE_PATTERN)}, 1)"
    return records_df.selectExpr(
        "*", f"if(status = 'ok', {fields_expr}, NULL) AS fields"
    ).select(
        "status",
        "source_table",
        cast_if_matches("trim(get(fields, 0))", "[+-]?[0-9]+", "bigint").alias(
            "from_id"
        ),
        _unquote_value("trim(get(fields, 2))").alias("title"),
        cast_if_matches("trim(get(fields, 1))", "[+-]?[0-9]+", "int").alias("ns"),
        expr("if(status = 'ok', NULL, record) AS record"),
    )


def read_parsed(spark: SparkSession, dump: Source) -> DataFrame:
    """Read a dump with :func:`parse_statements`, or return it unchanged if already parsed."""
    if isinstance(dump, DataFrame) and "status" in dump.columns:
        return dump
    return parse_statements(read_statements(spark, dump))


def filter_table_rows(valid_df: DataFrame, table: str) -> DataFrame:
    """Filter the valid rows from :func:`parse_statements` to a single source table."""
    return valid_df.where(f"source_table = {quote_sql_string(table)}").drop(
        "source_table"
    )


def _unquote_value(value: str) -> Column:
    """Unquote and unescape a value, splitting on escaped backslashes to leave simple escapes."""
    content = f"substring({value}, 2, length({value}) - 2)"
    return expr(rf"""
        CASE WHEN {value} IN ('', 'NULL') THEN NULL
             WHEN NOT startswith({value}, '\'') THEN {value}
             WHEN NOT contains({value}, '\\') THEN {content}
             ELSE array_join(transform(split({content}, r'\\\\'), piece -> replace(
                 replace(replace(replace(piece, '\\n', '\n'), '\\r', '\r'), '\\t', '\t'), '\\')),
                 '\\')
        END
    """)
