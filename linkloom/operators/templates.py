"""Extract the fields of infoboxes and other templates, which the plain text omits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from linkloom.functions import wikitext
from linkloom.functions.arrays import let_sql, running_aggregate_sql
from linkloom.functions.delimiters import (
    Delimiters,
    mask_spans_sql,
    delimiter_pairs_sql,
)
from linkloom.functions.parsing import evaluate_once

_LINK_DELIMITERS = Delimiters("[[", "]]")
_WHITESPACE_SQL = "' \t\n\r\f\v'"


def extract_template_calls(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``place`` and ``content`` for each ``{{call}}``, at any nesting depth.

    Calls are numbered from 1 by start position, and calls inside comments are ignored. Unmatched
    delimiters are treated as literal text.
    """
    text = evaluate_once(wikitext.drop_comments("wikitext")).alias("text")
    texts = pages.where("contains(wikitext, '{')").select("page_id", text)
    contents_sql = f"""transform({delimiter_pairs_sql("text", wikitext.TEMPLATE.sql)},
        pair -> string(substring(data, pair.start + 3, pair.stop - pair.start - 4)))"""
    calls = texts.select(
        "page_id", posexplode(expr(let_sql(contents_sql, data="binary(text)")))
    )
    return calls.selectExpr("page_id", "pos + 1 AS place", "col AS content")


def parse_template_fields(pages: DataFrame) -> DataFrame:
    """Parse template calls into one row per field.

    Returns ``page_id``, ``place``, ``template``, ``field_no``, ``field_name`` and ``field_value``.
    Calls are split on ``|`` and fields on their first ``=``, ignoring those inside nested calls and
    links. Unnamed fields have a null name, and a call without fields yields one row with
    ``field_no`` 0. Strings are trimmed and keep their nested markup. Requires no shuffle.
    """
    nested_spans_sql = (
        f"flatten(transform(types, type -> {delimiter_pairs_sql('content', 'type')}))"
    )
    masked_sql = let_sql(
        mask_spans_sql("data", f"sort_array({nested_spans_sql})", "_"),
        types=f"array({wikitext.TEMPLATE.sql}, {_LINK_DELIMITERS.sql})",
    )
    # Masking preserves byte length, so offsets in the masked content also apply to the original.
    end_offsets_sql = running_aggregate_sql(
        "transform(pieces, piece -> octet_length(piece) + 1)", "earlier + later"
    )
    fields_sql = let_sql(
        f"""zip_with(pieces, {end_offsets_sql}, (piece, stop) -> struct(
            string(substring(data, 1, octet_length(pieces[0]))) AS template,
            substring(data, stop - octet_length(piece), octet_length(piece)) AS field,
            if(contains(piece, '='), octet_length(substring_index(piece, '=', 1)), NULL) AS named,
            size(pieces) = 1 AS is_alone))""",
        data="binary(content)",
        pieces=rf"split(if(content RLIKE r'\{{\{{|\[\[', {masked_sql}, content), '[|]')",
    )
    exploded = extract_template_calls(pages).select(
        "page_id", "place", posexplode(expr(fields_sql))
    )
    field_sql = "if(pos > 0, col.field, NULL)"
    return exploded.where("pos > 0 OR col.is_alone").selectExpr(
        "page_id",
        "place",
        f"btrim(replace(col.template, '_', ' '), {_WHITESPACE_SQL}) AS template",
        "pos AS field_no",
        f"btrim(string(substring({field_sql}, 1, col.named)), {_WHITESPACE_SQL}) AS field_name",
        f"btrim(string(substring({field_sql}, nvl(col.named + 2, 1))), {_WHITESPACE_SQL}) AS field_value",
    )
