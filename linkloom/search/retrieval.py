"""Join-based batch retrieval for a table of queries (``query_id``, ``query_text``).

Hits have ``query_id``, ``place``, ``page_id`` and ``relevance``. Postings and documents must be
in the format returned by :func:`linkloom.search.indexes.build_search_tables`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    expr,
    log,
    posexplode,
)

from linkloom.functions.text import terms
from linkloom.operators.joins import estimate_size_bytes, skew_safe_join
from linkloom.operators.ordering import top_per_group
from linkloom.scratch import materialize
from linkloom.search import stems

# Relevance is rounded to nine decimals for ranking, so scores within this tolerance may tie.
_TIE = 2e-9

# Pruning adds three shuffles, so skip it when the product of the query and posting sizes in bytes
# is below this threshold (a few hundred queries over a few megabytes).
_MIN_SIZE_TO_PRUNE = 2**36


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return one row per ``query_id`` and distinct ``term``, with the query's ``n_terms``."""
    tokenized = queries.select(
        "query_id", array_distinct(terms("query_text")).alias("terms")
    )
    return tokenized.selectExpr(
        "query_id", "size(terms) AS n_terms", "explode(terms) AS term"
    )


def score_text_matches(matched_terms: DataFrame) -> DataFrame:
    """Compute ``text_match`` and query term ``coverage`` from query terms joined to postings."""
    return matched_terms.groupBy("query_id", "page_id").agg(
        expr("sum(ln(1 + tf)) AS text_match"),
        expr("count(*) / max(n_terms) AS coverage"),
    )


def search(
    query_terms: DataFrame,
    postings: DataFrame,
    documents: DataFrame,
    k: int = 10,
    relevance: Column | None = None,
) -> DataFrame:
    """Return the top ``k`` documents per query that contain any of its terms.

    ``relevance`` may reference columns from :func:`score_text_matches` and ``documents``. It
    defaults to the text match times the blended score, in which case only the results of
    :func:`find_top_k_candidates` need scoring.
    """
    matched_terms = skew_safe_join(postings, query_terms, "term")
    if relevance is None:
        relevance = col("blended") * col("text_match")
        if (
            estimate_size_bytes(query_terms) * estimate_size_bytes(postings)
            >= _MIN_SIZE_TO_PRUNE
        ):
            candidates = skew_safe_join(
                find_top_k_candidates(query_terms, postings, documents, k),
                query_terms,
                "query_id",
            )
            matched_terms = skew_safe_join(candidates, postings, ["term", "page_id"])
    matches = skew_safe_join(score_text_matches(matched_terms), documents, "page_id")
    return _top_hits(matches.withColumn("relevance", relevance), k)


def find_top_k_candidates(
    query_terms: DataFrame, postings: DataFrame, documents: DataFrame, k: int
) -> DataFrame:
    """Return ``query_id`` and ``page_id`` of matches that may rank in the top ``k``, ties included.

    Uses max-score pruning (Turtle and Flood, 1995). The ``k``-th best score for any single term is
    a lower bound (``floor``) for its query. A document's upper bound comes from the rarest query
    term it contains, with each more common term adding its maximum match score. Postings of a very
    common term are therefore kept only if they reach the lower bound on their own, and the rest
    are never shuffled.
    """
    query_postings = skew_safe_join(
        postings, query_terms, "term", "left_semi"
    ).selectExpr("*", "ln(1 + tf) AS match")
    scored_postings = skew_safe_join(
        query_postings, documents.select("page_id", "blended"), "page_id"
    )
    top_postings = top_per_group(
        scored_postings.where("blended > 0"), "term", k, "blended * match", "page_id"
    )
    kth_scores = top_postings.where(f"place = {int(k)}").selectExpr(
        "term", "blended * match AS assured"
    )
    term_stats = query_postings.groupBy("term").agg(
        expr("count(*) AS holders"), expr("max(match) AS most")
    )
    bounds = skew_safe_join(
        query_terms, term_stats.join(kth_scores, "term", "left"), "term"
    ).selectExpr(
        "query_id",
        "term",
        f"max(assured) OVER (PARTITION BY query_id) - {_TIE}D AS floor",
        "sum(most) OVER (PARTITION BY query_id ORDER BY holders DESC, term) - most AS commoner",
    )
    is_candidate = "floor IS NULL OR blended * (match + commoner) >= floor"
    return (
        skew_safe_join(scored_postings, bounds, "term")
        .where(is_candidate)
        .select("query_id", "page_id")
        .distinct()
    )


def search_bm25(
    query_terms: DataFrame,
    postings: DataFrame,
    documents: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Like :func:`search`, with BM25 times the blended score as relevance."""
    stat_exprs = "count(*) AS size", "nvl(nullif(avg(length), 0), 1) AS mean_length"
    corpus_stats = documents.selectExpr(*stat_exprs).first()
    query_postings = skew_safe_join(
        postings, query_terms.select("term").distinct(), "term", "left_semi"
    )
    doc_freq, tf = count("*"), col("tf")
    idf = log(1 + (corpus_stats["size"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
        "idf"
    )
    weighted_terms = skew_safe_join(
        query_terms, query_postings.groupBy("term").agg(idf), "term"
    )
    saturated_tf = (
        (k1 + 1)
        * tf
        / (tf + k1 * (1 - b + b * col("length") / corpus_stats["mean_length"]))
    )
    relevance = F.max("blended") * F.sum(col("idf") * saturated_tf)
    matched_terms = skew_safe_join(
        skew_safe_join(query_postings, documents, "page_id"), weighted_terms, "term"
    )
    return _top_hits(
        matched_terms.groupBy("query_id", "page_id").agg(relevance.alias("relevance")),
        k,
    )


def search_by_stem(
    query_terms: DataFrame, postings: DataFrame, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Like :func:`search`, with the same stemming applied to queries and the full ``postings``."""
    words = stems.vocabulary(postings)
    all_terms = words.select("term").union(query_terms.select("term")).distinct()
    term_stems = materialize(stems.stem_terms(all_terms, words))
    query_stems = skew_safe_join(query_terms, term_stems, "term").selectExpr(
        "query_id", "n_terms", "stem AS term"
    )
    index = stems.build_stem_index(postings, term_stems).withColumnRenamed(
        "stem", "term"
    )
    return search(query_stems.distinct(), index, documents, k)


def phrase_search(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Count phrase ``occurrences`` per ``query_id`` and ``page_id`` for multi-term queries.

    Queries and texts are joined on bigrams, which are far more selective than single terms.
    Matches are grouped by the phrase start position they imply, and the phrase occurs wherever
    all of its bigrams match.
    """
    fields = posexplode(array("title", "description")).alias("field", "text")
    texts = documents.select("page_id", fields)
    text_bigrams = _explode_bigrams(texts, "text").select(
        "page_id", "field", "position", "pair"
    )
    query_bigrams = _explode_bigrams(queries, "query_text").selectExpr(
        "query_id", "n_pairs", "position AS offset", "pair"
    )
    matches_by_start = skew_safe_join(text_bigrams, query_bigrams, "pair").groupBy(
        "query_id", "page_id", "field", "n_pairs", expr("position - offset AS start")
    )
    phrase_matches = matches_by_start.count().where("count = n_pairs")
    return phrase_matches.groupBy("query_id", "page_id").agg(
        expr("count(*) AS occurrences")
    )


def _explode_bigrams(df: DataFrame, text: str) -> DataFrame:
    bigrams_sql = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    tokenized = df.withColumn("words", terms(text)).selectExpr(
        "*", "size(words) - 1 AS n_pairs"
    )
    return tokenized.selectExpr("*", f"posexplode({bigrams_sql}) AS (position, pair)")


def _top_hits(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(scored, "query_id", k, "round(relevance, 9)", "page_id")
    return ranked.select("query_id", "place", "page_id", "relevance")
