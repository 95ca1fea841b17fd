"""Split XML dumps into one record per page so a single file can be read in parallel.

The text reader splits on every ``<page>``. A task cannot tell whether its split starts inside a
CDATA section, comment or processing instruction, where that text is not a tag, but such a false
boundary can be detected in the preceding fragment. If one is found, the fragments between two
closing tags are concatenated and split again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.functions.parsing import quote_sql_string
from linkloom.operators.joins import sized
from linkloom.scratch import materialize

PAGE_START = "<page>"
PAGE_END = "</page>"

# Session config declaring that every "<" in dump content is escaped, as in MediaWiki output.
# Enabling it skips the scan for false record boundaries.
ESCAPED_DUMPS = "spark.linkloom.escapedDumps"

_SECTION_START_PATTERN = r"<(?:!\[CDATA\[|!--|\?)"
SECTION_PATTERN = r"<(?:!\[CDATA\[.*?\]\]|!--.*?--|\?.*?\?)>"
_UNCLOSED_SECTION_PATTERN = (
    rf"(?s)\A(?:[^<]++|{SECTION_PATTERN}|(?!{_SECTION_START_PATTERN})<)*+<"
)

# Distinguishes a page truncated at any point from a file header: only the page contains a page
# field or an incomplete tag.
_PARTIAL_PAGE_PATTERN = (
    r"<(?:title|ns|id|redirect|restrictions|revision|text)[\s/>]|<[^<>]*+\z"
)

_HAS_PAGE_END_SQL = f"contains(value, '{PAGE_END}')"


def add_file_location(fragments: DataFrame) -> DataFrame:
    """Add the source ``file`` and ``block`` offset to a batch or streaming text DataFrame."""
    return fragments.selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS block"
    )


def extract_records(fragments: DataFrame) -> DataFrame:
    """Extract header and page records into ``value`` from :func:`add_file_location` output.

    The reader does not identify a file's first fragment, so headers are detected by the absence of
    page content. Each page has its opening tag restored; truncated pages remain unclosed.
    """
    if fragments.sparkSession.conf.get(ESCAPED_DUMPS, "false").lower() != "true":
        if fragments.where(
            f"NOT {_HAS_PAGE_END_SQL} AND value RLIKE {quote_sql_string(_UNCLOSED_SECTION_PATTERN)}"
        ).count():
            fragments = _resplit_fragments(fragments)
    return fragments.selectExpr(
        f"""if({_HAS_PAGE_END_SQL} OR value RLIKE {quote_sql_string(_PARTIAL_PAGE_PATTERN)},
               concat('{PAGE_START}', value), replace(value, '{PAGE_START}')) AS value"""
    )


def page_element(record_expr: str) -> str:
    """Build SQL that extracts a record's first page element, or an empty string if unclosed."""
    pattern = rf"(?s)\A{_pattern_before_tag(PAGE_START)}({PAGE_START}{_pattern_before_tag(PAGE_END)}{PAGE_END})"
    return f"regexp_extract({record_expr}, {quote_sql_string(pattern)}, 1)"


def _pattern_before_tag(tag: str) -> str:
    """Build a regex matching up to the next ``tag``, ignoring tags in closed sections only."""
    return rf"(?:[^<]++|{SECTION_PATTERN}|(?!{tag}|{_SECTION_START_PATTERN})<)*+(?:[^<]++|(?!{tag})<)*+"


def _resplit_fragments(fragments: DataFrame) -> DataFrame:
    """Re-split on actual page tags, grouping only fragments that may belong to the same record."""
    indexed_df = materialize(
        fragments.selectExpr(
            "*",
            "monotonically_increasing_id() AS piece",
            f"{_HAS_PAGE_END_SQL} AS closes",
        )
    )
    flagged_df = indexed_df.join(
        sized(_stretches(indexed_df.drop("value"))), "piece", "left"
    )
    sorted_values_expr = "sort_array(collect_list(struct(block, piece, value))).value"
    merged_df = (
        flagged_df.where("is_fragment")
        .groupBy("file", "closer")
        .agg(expr(f"concat_ws('{PAGE_START}', '', {sorted_values_expr}) AS value"))
    )
    record_pattern = quote_sql_string(
        f"(?s){PAGE_START}({_pattern_before_tag(PAGE_START)})"
    )
    resplit_df = merged_df.selectExpr(
        f"explode(regexp_extract_all(value, {record_pattern}, 1)) AS value"
    )
    return flagged_df.where("is_fragment IS NULL").select("value").union(resplit_df)


def _stretches(metadata_df: DataFrame) -> DataFrame:
    """Group each unclosed ``piece`` with the next one that has a closing tag, keyed by ``closer``.

    Fragments are ordered within each block, so the per-file window only sees one row per block.
    """
    closing_df = metadata_df.selectExpr(
        "*", "if(closes, struct(block, piece), NULL) AS closer"
    )
    first_closing_df = closing_df.groupBy("file", "block").agg(
        F.min("closer").alias("closer")
    )
    later_blocks_window = (
        "PARTITION BY file ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    next_closing_df = first_closing_df.selectExpr(
        "file",
        "block",
        f"min(closer) OVER ({later_blocks_window} AND 1 PRECEDING) AS beyond",
    )
    next_in_block_expr = (
        "min(closer) OVER (PARTITION BY file, block ORDER BY piece DESC)"
    )
    boundaries_df = closing_df.join(next_closing_df, ["file", "block"]).selectExpr(
        "piece", "closes", f"coalesce({next_in_block_expr}, beyond).piece AS closer"
    )
    fragment_ids_expr = "explode(array_compact(array(piece, closer))) AS piece"
    return (
        boundaries_df.where("NOT closes")
        .selectExpr(fragment_ids_expr, "closer", "true AS is_fragment")
        .distinct()
    )
