"""Helpers for parsing untrusted text."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr

# Accept only standard JSON, and lift the parser's default limit of 20 million characters per string.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches ``pattern`` and fits the type."""
    anchored_pattern = quote_sql_string(rf"\A(?:{pattern})\z")
    return expr(
        f"CASE WHEN {text} RLIKE {anchored_pattern} THEN try_cast({text} AS {data_type}) END"
    )


def parse_non_negative_long(text: str) -> Column:
    """Parse an id or count of 1 to 18 ASCII digits, which always fits a bigint; otherwise null."""
    return cast_if_matches(text, "[0-9]{1,18}", "bigint")


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does
    not inline generator output, and this generator yields exactly one row.
    """
    return explode(array(column))
