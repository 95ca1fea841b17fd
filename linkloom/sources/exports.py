"""Parsers for external delimited files: link exports, edges, traffic logs and counts.

Fields are not quoted, escaped or padded, so a title may start with a quotation mark.
Extra trailing fields are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linkloom.functions.parsing import cast_if_matches, parse_non_negative_long
from linkloom.sources.tsv import text_field


def parse_links(lines: DataFrame, with_ns: bool = True) -> DataFrame:
    """Parse tab-separated lines of ``from_id``, ``title`` and ``ns``.

    Use ``with_ns=False`` for files already filtered to the main namespace, which omit ``ns``.
    """
    ns_expr = "get(fields, 2)" if with_ns else "'0'"
    return _parse(
        lines,
        "\t",
        ("from_id", parse_non_negative_long("get(fields, 0)"), "bad_id"),
        ("title", _field_or_null(1), "bad_title"),
        ("ns", cast_if_matches(ns_expr, "-?[0-9]{1,9}", "int"), "bad_ns"),
    )


def parse_titles(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines of ``page_id`` and ``title``."""
    return _parse(
        lines,
        "\t",
        ("page_id", parse_non_negative_long("get(fields, 0)"), "bad_id"),
        ("title", _field_or_null(1), "bad_title"),
    )


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Parse space-separated lines of site, ``title``, ``view_count`` and bytes."""
    return _parse(
        lines,
        " ",
        ("title", _field_or_null(1), "bad_title"),
        ("view_count", parse_non_negative_long("get(fields, 2)"), "bad_count"),
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines of ``src`` and ``dst``. Any signed 64-bit integer is a valid ID."""
    endpoints = (
        cast_if_matches(f"get(fields, {index})", "-?[0-9]{1,19}", "bigint")
        for index in (0, 1)
    )
    return _parse(
        lines,
        "\t",
        ("src", next(endpoints), "bad_source"),
        ("dst", next(endpoints), "bad_target"),
    )


def parse_counts(lines: DataFrame, count_col: str) -> DataFrame:
    """Parse tab-separated lines of ``title`` and a view or edit count, named by ``count_col``.

    Also accepts upstream job output, where the original title may only be in the ``exact=`` field.
    """
    return _parse(
        lines,
        "\t",
        ("title", expr(f"nullif({text_field('title', 0)}, '')"), "bad_title"),
        (count_col, parse_non_negative_long("get(fields, 1)"), "bad_count"),
    )


def _field_or_null(index: int) -> Column:
    return expr(f"nullif(get(fields, {index}), '')")


def _parse(
    lines: DataFrame, separator: str, *field_specs: tuple[str, Column, str]
) -> DataFrame:
    """Parse lines using (name, value, error code) specs; the first null field sets the status."""
    split_df = lines.selectExpr("value", f"split(value, '{separator}') AS fields")
    typed_df = split_df.withColumns({name: value for name, value, _ in field_specs})
    error_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{error}'" for name, _, error in field_specs
    )
    columns = [name for name, _, _ in field_specs]
    return typed_df.selectExpr(
        f"CASE {error_cases} ELSE 'ok' END AS status", *columns, "value AS record"
    )
