"""Build one feature record per article with its text, page views and edit count.

Counts are summed by normalized title. When pages share a title, the highest page id owns it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nvl

from linkloom.functions.text import normalize_title
from linkloom.operators.joins import sized
from linkloom.operators.links import filter_articles
from linkloom.operators.markup import extract_article_texts, strip_markup
from linkloom.scratch import run_with_metrics

_COUNT_COLUMNS = ("pageview", "editcount")


def build_page_features(
    texts: DataFrame, views: DataFrame, edits: DataFrame, fill: int | None = 0
) -> DataFrame:
    """Deduplicate ``texts`` by normalized title and add view and edit counts.

    Title owners and counts are computed from ids and titles only, then hash-joined to the texts to
    avoid sorting the text. A missing ``pageview`` or ``editcount`` defaults to ``fill``; ``None``
    leaves it null so that strict publishing rejects it.

    Plain-text input may contain duplicate pages, as dumps do. Only a title owner's versions are
    compared, and the minimum by title and description is kept. A page table has ``wikitext``
    instead of ``description``, and a duplicate title owner in it raises an error.
    """
    version_counts = texts.groupBy(normalize_title().alias("title"), "page_id").count()
    owners = _aggregate_title_owners(
        version_counts, views, edits, fill, "max_by(count, page_id) > 1 AS is_repeated"
    )
    if "description" not in texts.columns:
        error_sql = "raise_error(concat('the page table repeats page ', owner))"
        unique_owners = owners.selectExpr(
            f"if(is_repeated, {error_sql}, owner) AS page_id", *_COUNT_COLUMNS
        )
        return strip_markup(texts).join(unique_owners.hint("shuffle_hash"), "page_id")
    materialize = partial(sized, otherwise="shuffle_hash")
    materialized_owners, metrics = run_with_metrics(
        owners, materialize, repeated="count_if(is_repeated)"
    )
    is_owner = expr("page_id = owner") & normalize_title().eqNullSafe(
        col("owned_title")
    )
    owner_texts = texts.join(materialized_owners, is_owner)
    features = owner_texts.where("NOT is_repeated").select(
        "page_id", "title", "description", *_COUNT_COLUMNS
    )
    if not metrics["repeated"]:
        return features
    duplicate_groups = owner_texts.where("is_repeated").groupBy(
        "page_id", "owned_title", *_COUNT_COLUMNS
    )
    deduplicated = duplicate_groups.agg(
        expr("min(struct(title, description)) AS version")
    )
    return features.union(deduplicated.select("page_id", "version.*", *_COUNT_COLUMNS))


def article_features(
    pages: DataFrame, redirects: DataFrame, views: DataFrame, edits: DataFrame
) -> DataFrame:
    """Build features directly from the page table for every article that has text.

    Counts are matched to titles before the text is joined, so the text is shuffled at most once.
    That shuffle is on page id, which is also the key of the downstream join with the ranks.
    """
    articles = filter_articles(pages.where("wikitext IS NOT NULL"), redirects)
    owners = _aggregate_title_owners(
        articles.select(normalize_title().alias("title"), "page_id"), views, edits, 0
    )
    return extract_article_texts(pages).join(
        owners.selectExpr("owner AS page_id", *_COUNT_COLUMNS), "page_id"
    )


def _aggregate_title_owners(
    pages: DataFrame,
    views: DataFrame,
    edits: DataFrame,
    fill: int | None,
    *aggregates: str,
) -> DataFrame:
    """Return each ``owned_title`` with its ``owner``, its counts and any extra SQL ``aggregates``.

    The three inputs are unioned into a single hash aggregation to avoid a join or a sort.
    """
    combined = pages
    for counts, column in zip((views, edits), _COUNT_COLUMNS):
        normalized_counts = counts.where("title <> ''").select(
            normalize_title().alias("title"), expr(f"nvl({column}, 0) AS {column}")
        )
        combined = combined.unionByName(normalized_counts, allowMissingColumns=True)
    totals = (nvl(F.sum(column), lit(fill)).alias(column) for column in _COUNT_COLUMNS)
    by_title = combined.groupBy(expr("title AS owned_title"))
    aggregated = by_title.agg(
        expr("max(page_id) AS owner"), *map(expr, aggregates), *totals
    )
    return aggregated.where("owner IS NOT NULL")
