"""Keyed JSON format: each line has a page ID, a tab and a JSON object with string values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    get,
    inline,
    substring_index,
    when,
)

from linkloom.functions.arrays import let
from linkloom.functions.parsing import (
    STRICT_JSON_OPTIONS,
    evaluate_once,
    parse_non_negative_long,
)
from linkloom.sources import schemas


def keyed_json_line(*columns: str) -> str:
    """Build SQL for a line keyed by ``page_id`` with ``columns`` as strings, omitting nulls."""
    fields_sql = ", ".join(f"string({name}) AS {name}" for name in columns)
    return f"concat(string(page_id), '\t', to_json(struct({fields_sql})))"


def parse_keyed_json_unchecked(lines: DataFrame, schema: str) -> DataFrame:
    """Parse :func:`keyed_json_line` output into the columns of ``schema``, without validation."""
    field_types = schemas.parse_field_types(schema)
    json_schema = ", ".join(
        f"{name} string" for name in field_types if name != "page_id"
    )
    body = from_json(
        expr("substr(value, instr(value, '\t') + 1)"), json_schema, STRICT_JSON_OPTIONS
    )
    key = substring_index("value", "\t", 1).alias("page_id")
    parsed_df = lines.select(key, inline(array(body)))
    return parsed_df.selectExpr(
        *[
            f"cast({name} AS {data_type}) AS {name}"
            for name, data_type in field_types.items()
        ]
    )


def parse_json_object(json_expr: str, json_schema: str) -> Column:
    """Parse the SQL expression ``json_expr``, returning null unless it is exactly one JSON object.

    Spark's JSON parser stops after the first value and ignores trailing content. Wrapping the
    input in an array that must end with a sentinel object rejects such content.
    """
    sentinel_expr = f"string(octet_length({json_expr}))"
    wrapped_json = expr(
        f"""concat('{{"objects":[', {json_expr}, ',{{"_end":', {sentinel_expr}, '}}]}}')"""
    )
    wrapper_schema = (
        f"objects array<struct<{json_schema}, _end string>>, unreadable string"
    )
    parsed_json = from_json(
        wrapped_json,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"},
    )

    def extract_single_object(wrapper: Column) -> Column:
        is_single_object = get(wrapper["objects"], 1)["_end"] == expr(sentinel_expr)
        return when(
            wrapper["unreadable"].isNull() & is_single_object,
            get(wrapper["objects"], 0),
        )

    return let(parsed_json, extract_single_object)


def parse_keyed_json(
    lines: DataFrame, string_cols: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``page_id`` and the given JSON fields from each line, ignoring unknown fields.

    The status is ``bad_id``, ``bad_json`` or ``ok``. Missing fields and counts that are not
    non-negative integers become null.
    """
    json_schema = ", ".join(f"{name} string" for name in (*string_cols, *count_cols))
    keyed_df = lines.selectExpr("value", "substring_index(value, '\t', 1) AS id")
    split_df = keyed_df.selectExpr("*", "substr(value, length(id) + 2) AS body")
    parsed_df = split_df.withColumn(
        "json", evaluate_once(parse_json_object("body", json_schema))
    ).withColumns(
        {
            "page_id": parse_non_negative_long("id"),
            **{name: col(f"json.{name}") for name in string_cols},
            **{name: parse_non_negative_long(f"json.{name}") for name in count_cols},
        }
    )
    status_expr = """CASE WHEN page_id IS NULL THEN 'bad_id'
                     WHEN json IS NULL THEN 'bad_json' ELSE 'ok' END AS status"""
    return parsed_df.selectExpr(
        status_expr, "page_id", *string_cols, *count_cols, "value AS record"
    )


def parse_texts(lines: DataFrame) -> DataFrame:
    """Parse saved plain text records into ``page_id``, ``title`` and ``description``."""
    return parse_keyed_json(lines, ("title", "description"))


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse saved features into the plain text columns, ``pageview`` and ``editcount``."""
    return parse_keyed_json(lines, ("title", "description"), ("pageview", "editcount"))
