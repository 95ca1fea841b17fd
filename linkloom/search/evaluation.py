"""Evaluate search results against relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.ordering import top_per_group


def compute_mean_grades(judgments: DataFrame) -> DataFrame:
    """Compute ``mean_grade`` and ``n_grades`` per query and page, using only grades from 0 to 3."""
    valid_judgments = judgments.dropna(subset=["query_id", "page_id"]).where(
        "grade BETWEEN 0 AND 3"
    )
    return valid_judgments.groupBy("query_id", "page_id").agg(
        expr("avg(grade) AS mean_grade"), expr("count(*) AS n_grades")
    )


def evaluate_search_quality(
    queries: DataFrame, hits: DataFrame, judgments: DataFrame, k: int = 10
) -> DataFrame:
    """Compute the ``hits`` and ``judged_hits`` counts and ``ndcg`` at ``k`` for each query.

    Unjudged hits have zero gain. The ideal ranking uses the highest-graded pages, whether or not
    they are indexed, and ``ndcg`` is null when the ideal DCG is zero.
    """
    grades = compute_mean_grades(judgments).drop("n_grades")
    dcg_sql = "nvl(sum(mean_grade / log2(place + 1)), 0)"
    ideal_ranking = top_per_group(grades, "query_id", k, "mean_grade", "page_id")
    ideal_dcg = ideal_ranking.groupBy("query_id").agg(expr(f"{dcg_sql} AS ideal"))
    hit_metrics = (
        hits.join(grades, ["query_id", "page_id"], "left")
        .groupBy("query_id")
        .agg(
            expr("count(*) AS hits"),
            expr("count(mean_grade) AS judged_hits"),
            expr(f"{dcg_sql} AS gained"),
        )
    )
    query_metrics = queries.join(hit_metrics, "query_id", "left").join(
        ideal_dcg, "query_id", "left"
    )
    return query_metrics.selectExpr(
        "query_id",
        "int(nvl(hits, 0)) AS hits",
        "int(nvl(judged_hits, 0)) AS judged_hits",
        "try_divide(nvl(gained, 0), ideal) AS ndcg",
    )
