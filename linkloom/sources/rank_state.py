"""Rank snapshot format: lines of page ID, score and optional comma-separated link targets."""

from pyspark.sql import DataFrame

from linkloom.functions.parsing import cast_if_matches, parse_non_negative_long

# Serializes ``page_id``, ``score`` and ``links`` as one line, omitting an empty link list.
SNAPSHOT_LINE = "concat_ws('\t', string(page_id), string(score), nullif(links, ''))"

_SCORE_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LINK_LIST_PATTERN = r"(?:[0-9]{1,18}+(?:,[0-9]{1,18}+)*+)?"


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """Parse each line into ``page_id``, ``score``, the raw ``links`` string and ``out_degree``.

    The status is ``bad_id``, ``bad_score`` (signed, infinite or non-numeric), ``bad_links`` or
    ``ok``. A missing link list becomes an empty string.
    """
    split_df = lines.selectExpr("value", "split(value, '\t', 4) AS fields")
    typed_df = split_df.withColumns(
        {
            "page_id": parse_non_negative_long("get(fields, 0)"),
            "score": cast_if_matches("get(fields, 1)", _SCORE_PATTERN, "double"),
            "links": cast_if_matches(
                "nvl(get(fields, 2), '')", _LINK_LIST_PATTERN, "string"
            ),
        }
    )
    return typed_df.selectExpr(
        """CASE WHEN page_id IS NULL THEN 'bad_id'
                WHEN score IS NULL OR score = double('inf') THEN 'bad_score'
                WHEN links IS NULL THEN 'bad_links'
                ELSE 'ok' END AS status""",
        "page_id",
        "score",
        "links",
        """if(links = '', 0, 1 + octet_length(links) - octet_length(replace(links, ',')))
           AS out_degree""",
        "value AS record",
    )
