"""Reports that join PageRank scores with article metadata and explain where they come from.

Scores are rounded before sorting, so that floating-point noise does not break ties.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.graph.pagerank import DAMPING, base_score
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.ordering import top_per_group, top_rows


def join_scores_with_titles(scores: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join scores with titles, returning ``title``, ``page_id`` and ``score``."""
    return titles.join(scores, "page_id").select("title", "page_id", "score")


def top_articles(scores: DataFrame, articles: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-scoring articles with their rank (``place``) and title."""
    return top_rows(
        join_scores_with_titles(scores, articles), k, "round(score, 9)", "page_id"
    )


def rank_movers(
    old_scores: DataFrame, new_scores: DataFrame, articles: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` articles whose score rose or fell by the largest factor."""
    joined_scores = (
        articles.select("page_id", "title")
        .join(
            old_scores.where("score > 0").selectExpr("page_id", "score AS old_score"),
            "page_id",
        )
        .join(
            new_scores.where("score > 0").selectExpr("page_id", "score AS new_score"),
            "page_id",
        )
    )
    ratio_expr = "greatest(old_score, new_score) / least(old_score, new_score)"
    return top_rows(joined_scores, k, f"round({ratio_expr}, 9)", "page_id")


def top_contributors(
    edges: DataFrame, scores: DataFrame, k: int = 3, damping: float = DAMPING
) -> DataFrame:
    """Return the top ``k`` sources of each link target by ``contribution`` to its score."""
    degrees = edges.groupBy("src").agg(expr("count(*) AS out_degree"))
    sources = degrees.join(scores.withColumnRenamed("page_id", "src"), "src")
    contribution_col = damping * col("score") * col("count") / col("out_degree")
    edge_counts = edges.groupBy("src", col("dst").alias("page_id")).count()
    contributions = skew_safe_join(edge_counts, sources, "src").withColumn(
        "contribution", contribution_col
    )
    top_contributions = top_per_group(
        contributions, "page_id", k, "round(contribution, 12)", "src"
    )
    return top_contributions.select("page_id", "place", "src", "contribution")


def category_ranks(members: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the article count, total score and top-ranked article for each ``category``."""
    return (
        skew_safe_join(members, scores, "page_id", "left")
        .groupBy("category")
        .agg(
            expr("count(*) AS n_articles"),
            expr("sum(nvl(score, 0)) AS total_score"),
            expr(
                "min(struct(0 - round(nvl(score, 0), 9), page_id)).page_id AS top_page_id"
            ),
        )
    )


def underlinked_articles(
    views: DataFrame, scores: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` viewed articles with the highest ratio of views to score."""
    viewed_articles = (
        views.where("pageview > 0")
        .join(scores, "page_id", "left")
        .fillna({"score": 0.0})
    )
    return top_rows(
        viewed_articles,
        k,
        f"round(pageview / greatest(score, {base_score()}D), 3)",
        "page_id",
    )
