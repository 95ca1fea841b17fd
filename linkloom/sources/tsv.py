"""Serialize and parse headerless, unquoted TSV files.

The format cannot represent tabs or line breaks inside strings, or distinguish null from an empty
string. In affected rows, those characters are replaced with U+FFFD and an extra field is appended:
``exact=`` followed by a JSON object of the original strings. Other tools ignore that field, and
:func:`parse_tsv` uses it to restore the row. All other rows are written unchanged.
"""

from pyspark.sql import DataFrame

from linkloom.functions.parsing import quote_sql_string
from linkloom.sources import schemas

_EXACT_PREFIX = "exact="
_HAS_EXACT_SQL = f"startswith(element_at(fields, -1), '{_EXACT_PREFIX}{{')"
_SEPARATOR_PATTERN = r"[\t\r\n]"


def tsv_line(schema: str) -> str:
    """Build SQL that serializes the ``schema`` columns as TSV. Null numbers become empty fields."""
    field_types = schemas.parse_field_types(schema)
    string_cols = [
        name for name, data_type in field_types.items() if data_type == "string"
    ]
    field_exprs = {name: f"nvl(string({name}), '')" for name in field_types}
    plain_expr = f"concat_ws('\t', {', '.join(field_exprs.values())})"
    if not string_cols:
        return plain_expr
    for name in string_cols:
        field_exprs[name] = (
            f"regexp_replace({field_exprs[name]}, {quote_sql_string(_SEPARATOR_PATTERN)}, '\ufffd')"
        )
    exact_expr = f"concat('{_EXACT_PREFIX}', to_json(struct({', '.join(string_cols)})))"
    escape_condition = " OR ".join(map(_needs_escaping, string_cols))
    return f"if({escape_condition}, concat_ws('\t', {', '.join(field_exprs.values())}, {exact_expr}), {plain_expr})"


def parse_tsv(lines: DataFrame, schema: str, **defaults: str) -> DataFrame:
    """Parse the TSV lines in ``value`` into typed columns, passing other columns through.

    Malformed numbers become null. Missing fields use their SQL value from ``defaults``, or null
    if there is none. Extra fields are ignored.
    """
    columns = []
    for index, (name, data_type) in enumerate(
        schemas.parse_field_types(schema).items()
    ):
        if data_type == "string":
            field_expr = text_field(name, index)
        else:
            field_expr = f"try_cast(get(fields, {index}) AS {data_type})"
        if name in defaults:
            field_expr = f"if(size(fields) - int({_HAS_EXACT_SQL}) > {index}, {field_expr}, {defaults[name]})"
        columns.append(f"{field_expr} AS {name}")
    passthrough_cols = [name for name in lines.columns if name != "value"]
    return lines.selectExpr(
        "split(value, '\t') AS fields", *passthrough_cols
    ).selectExpr(*columns, *passthrough_cols)


def text_field(name: str, index: int) -> str:
    """Build SQL that reads ``name`` from the ``exact=`` field if present, else ``fields[index]``."""
    exact_expr = f"substring(element_at(fields, -1), {len(_EXACT_PREFIX) + 1})"
    return f"if({_HAS_EXACT_SQL}, get_json_object({exact_expr}, '$.{name}'), get(fields, {index}))"


def _needs_escaping(text: str) -> str:
    """Build a SQL predicate for strings that require the ``exact=`` field.

    This includes a leading byte order mark, which would be dropped at the start of a file.
    """
    separator_checks = [f"contains({text}, '{separator}')" for separator in "\t\r\n"]
    prefix_checks = [
        f"startswith({text}, '{prefix}')" for prefix in ("\ufeff", _EXACT_PREFIX)
    ]
    return " OR ".join([f"{text} IS NULL", *separator_checks, *prefix_checks])
