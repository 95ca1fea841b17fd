"""Learning to rank documents from graded relevance judgments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, greatest, least, lit

from linkloom.learning import ridge
from linkloom.learning.folds import FOLDS, assign_fold
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize
from linkloom.search.evaluation import compute_mean_grades
from linkloom.search.indexes import build_search_tables
from linkloom.search.retrieval import extract_query_terms, score_text_matches
from linkloom.search.signals import SIGNALS

BLEND_FEATURES = ("text_match", *SIGNALS)
RERANKING_FEATURES = ("coverage", *BLEND_FEATURES)


def build_graded_examples(
    queries: DataFrame, judgments: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the grades and features for each judged pair of a known query and a document.

    Text matches are computed only for judged pairs, so frequent terms cost no more than rare ones.
    """
    grades = compute_mean_grades(judgments)
    query_terms = extract_query_terms(queries)
    judged_terms = skew_safe_join(
        grades.select("query_id", "page_id"), query_terms, "query_id"
    )
    postings, blended = build_search_tables(documents, query_terms)
    matches = score_text_matches(
        skew_safe_join(judged_terms, postings, ["term", "page_id"])
    )
    valid_grades = skew_safe_join(grades, queries, "query_id", "left_semi")
    grades_with_matches = valid_grades.join(matches, ["query_id", "page_id"], "left")
    examples = skew_safe_join(
        grades_with_matches, blended.select("page_id", *SIGNALS), "page_id"
    )
    return examples.fillna(0.0, ["text_match", "coverage"])


def fit_blend_model(examples: DataFrame) -> ridge.LinearModel:
    """Fit a ridge regression that predicts the grade from the text match and the scaled signals."""
    moments = ridge.compute_moments(
        examples, BLEND_FEATURES, "mean_grade", copies="n_grades"
    )
    return ridge.fit(moments.values(), BLEND_FEATURES)


def cross_validate(examples: DataFrame) -> tuple[DataFrame, ridge.LinearModel]:
    """Return out-of-fold ``predicted`` grades, split by query, and a model fitted on all folds."""
    examples_with_folds = materialize(examples.select("*", assign_fold("query_id")))
    moments = ridge.compute_moments(
        examples_with_folds,
        RERANKING_FEATURES,
        "mean_grade",
        copies="n_grades",
        fold="fold",
    )

    def fit_excluding_fold(held_out_fold: int) -> ridge.LinearModel:
        return ridge.fit(
            (m for fold, m in moments.items() if fold != held_out_fold),
            RERANKING_FEATURES,
        )

    held_out_prediction = array(
        [fit_excluding_fold(fold).prediction for fold in range(FOLDS)]
    )[col("fold")]
    # Round so that results are reproducible regardless of floating-point summation order.
    predicted = F.round(
        least(greatest(held_out_prediction, lit(0.0)), lit(3.0)), 6
    ).alias("predicted")
    predictions = examples_with_folds.select(
        "query_id", "page_id", "fold", "mean_grade", predicted
    )
    return predictions, ridge.fit(moments.values(), RERANKING_FEATURES)


def fold_errors(predictions: DataFrame) -> DataFrame:
    """Return each fold's mean squared error and grade variance (the predict-the-mean baseline)."""
    return predictions.groupBy("fold").agg(
        expr("count(*) AS n_examples"),
        expr("avg(pow(predicted - mean_grade, 2)) AS squared_error"),
        expr("var_pop(mean_grade) AS variance"),
    )
