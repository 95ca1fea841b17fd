"""Build search documents, report rejected pages and compute changes between two indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.functions.text import utf16_length, remove_emoji


def sanitize(features: DataFrame) -> DataFrame:
    """Compute ``descriptionsize`` from the raw text, then strip emoji from title and description."""
    return features.withColumns(
        {
            "descriptionsize": utf16_length("description"),
            "title": remove_emoji("title"),
            "description": remove_emoji("description"),
        }
    )


def validate_pages(
    features: DataFrame, scores: DataFrame, strict: bool = False
) -> DataFrame:
    """Return every page in either input with its document columns and any rejection ``reason``.

    A document requires a title and a description, plus both counts in ``strict`` mode. A valid
    document's missing score or counts default to 0.
    """
    pages = sanitize(features).join(
        scores.select("page_id", "score"), "page_id", "full"
    )
    return pages.selectExpr("*", f"{_reject_reason(strict)} AS reason").selectExpr(
        *_document_columns("if(reason IS NULL, nvl(score, 0), score)"), "reason"
    )


def build_search_documents(
    features: DataFrame, scores: DataFrame, strict: bool = False
) -> DataFrame:
    """Build the documents that pass :func:`validate_pages`, without computing the rejected pages."""
    valid_pages = sanitize(features.where(f"{_reject_reason(strict)} IS NULL"))
    scored_pages = valid_pages.join(
        scores.select("page_id", "score"), "page_id", "left"
    )
    return scored_pages.selectExpr(*_document_columns("nvl(score, 0)"))


def find_rejected_pages(
    features: DataFrame, scores: DataFrame, strict: bool = False
) -> DataFrame:
    """Return ``page_id``, ``score`` and ``reason`` for each rejected page in either input."""
    rejected_pages = validate_pages(features, scores, strict).where(
        "reason IS NOT NULL"
    )
    return rejected_pages.select("page_id", "score", "reason")


def compute_index_changes(
    old: DataFrame, new: DataFrame, score_tolerance: float = 1e-6
) -> DataFrame:
    """Diff the ``old`` and ``new`` documents, returning the new columns and an ``action``.

    The action is ``insert``, ``update`` or ``delete``. Score changes within ``score_tolerance``
    do not trigger reindexing. Old documents are hashed before the join to avoid shuffling their
    text.
    """
    digest_sql = "sha2(to_json(struct(title, description, descriptionsize, pageview, editcount)), 256)"
    old_digests = old.selectExpr(
        "page_id", f"{digest_sql} AS old_digest", "score AS old_score"
    )
    action = expr(f"""
        CASE WHEN old_digest IS NULL THEN 'insert'
             WHEN digest IS NULL THEN 'delete'
             WHEN digest <> old_digest OR abs(score - old_score) > {score_tolerance!r}D
                 THEN 'update' END AS action
    """)
    joined = new.selectExpr("*", f"{digest_sql} AS digest").join(
        old_digests, "page_id", "full"
    )
    return joined.select(*new.columns, action).where("action IS NOT NULL")


def _document_columns(score_sql: str) -> list[str]:
    count_columns = [
        f"double(nvl({name}, 0)) AS {name}"
        for name in ("descriptionsize", "pageview", "editcount")
    ]
    return ["page_id", "title", "description", f"{score_sql} AS score", *count_columns]


def _reject_reason(strict: bool) -> str:
    return f"""
        CASE WHEN title IS NULL OR description IS NULL THEN 'missing_description'
             WHEN {strict} AND (pageview IS NULL OR editcount IS NULL) THEN 'missing_count' END
    """
