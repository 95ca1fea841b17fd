"""Match titles to articles despite differences in encoding, case, spacing or Unicode form."""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lower,
    regexp_replace,
    trim,
    when,
)

from linkloom.operators.joins import skew_safe_join
from linkloom.operators.links import (
    filter_articles,
    drop_redirect_sources,
    normalize_titles,
)
from linkloom.workers import ship_package

_PERCENT_ESCAPES_PATTERN = "(?:%[0-9A-Fa-f]{2})++"

# Matches all but Latin, Cyrillic, kana, Han and Hangul syllables, which are NFC-stable in any order.
_MAY_COMPOSE = (
    r"[^\u0000-\u02FF\u0400-\u0482\u3041-\u3096\u30A1-\u30FF\u4E00-\u9FFF\uAC00-\uD7A3]"
)


def recover_titles(
    pages: DataFrame, links: DataFrame, redirects: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Map unmatched titles to articles, returning ``title``, ``page_id``, ``n_links``, ``pageview``.

    A link or traffic title is unmatched if no main-namespace page has it. It maps to the highest
    article id with the same :func:`title_match_key`, or is dropped if there is none. Links and
    views are summed per title first, so the key is computed only once per distinct title.
    """
    view_rows = traffic.selectExpr("title", "0 AS links", "nvl(view_count, 0) AS views")
    link_rows = drop_redirect_sources(links, redirects).selectExpr("title", "1", "0")
    combined = normalize_titles(view_rows.union(link_rows))
    totals = (
        combined.where("title IS NOT NULL")
        .groupBy("title")
        .agg(expr("sum(links) AS n_links"), expr("sum(views) AS pageview"))
    )
    existing_titles = normalize_titles(pages.where("ns = 0")).select("title").distinct()
    unmatched = totals.join(existing_titles, "title", "left_anti").withColumn(
        "loose", title_match_key(unescape=True)
    )
    article_keys = filter_articles(pages, redirects).select(
        "page_id", title_match_key(unescape=False).alias("loose")
    )
    owners = article_keys.groupBy("loose").agg(
        expr("max(if(loose = '', NULL, page_id)) AS page_id")
    )
    matched = skew_safe_join(unmatched, owners.where("page_id IS NOT NULL"), "loose")
    return matched.select("title", "page_id", "n_links", "pageview")


def title_match_key(unescape: bool) -> Column:
    """Build a lowercase, NFC-normalized join key from ``title``, with spaces collapsed.

    With ``unescape``, ``%XX`` sequences that are valid UTF-8 are decoded first. Spark has no
    built-in for that or for Unicode normalization, so titles that may need either are processed
    in batches by an Arrow UDF.
    """
    ship_package(SparkSession.active())
    needs_udf = col("title").rlike(
        f"{_PERCENT_ESCAPES_PATTERN}|{_MAY_COMPOSE}" if unescape else _MAY_COMPOSE
    )
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in each join's filter.
    normalize_udf = arrow_udf(lambda titles: _normalize_nfc(titles, unescape), "string")
    normalized = normalize_udf.asNondeterministic()(when(needs_udf, col("title")))
    return lower(trim(regexp_replace(coalesce(normalized, "title"), "[ _]+", " ")))


def _normalize_nfc(titles: pa.Array, unescape: bool) -> pa.Array:
    non_null = titles.drop_null().to_pylist()
    decoded = (
        (
            re.sub(_PERCENT_ESCAPES_PATTERN, _decode_percent_escapes, title)
            for title in non_null
        )
        if unescape
        else non_null
    )
    normalized = pa.array(
        [unicodedata.normalize("NFC", title) for title in decoded], titles.type
    )
    return pc.replace_with_mask(titles, titles.is_valid(), normalized)


def _decode_percent_escapes(escapes: re.Match) -> str:
    try:
        return bytes.fromhex(escapes[0].replace("%", "")).decode()
    except UnicodeDecodeError:
        return escapes[0]
