"""Category classification from text with complement naive Bayes (Rennie et al., 2003).

The model is a table of term weights that is joined to the texts, so the vocabulary is neither
hashed nor collected to the driver, and the models for all folds share a single count aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    lit,
    try_element_at,
)

from linkloom.functions.text import terms
from linkloom.learning.folds import assign_fold, replicate_to_training_folds
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize

# Store log-likelihoods as fixed-point integers so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def predict_categories(
    texts: DataFrame, members: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return the ``page_id``, ``fold``, and ``actual`` and ``predicted`` class of every text.

    ``actual`` is the first of ``classes`` that the page belongs to. ``predicted`` uses only the
    description, with a model trained on the labelled pages in the other folds, and is null only if
    there are none. A text with no known terms gets the majority class of those pages.
    """
    class_names = lit(list(classes)).cast("array<string>")
    indexed_members = members.select(
        "page_id", array_position(class_names, col("category")).alias("label")
    )
    labels = (
        indexed_members.where("label > 0")
        .groupBy("page_id")
        .agg(expr("int(min(label)) AS label"))
    )
    tokenized = texts.select(
        "page_id", assign_fold("page_id"), terms("description").alias("terms")
    )
    pages = materialize(tokenized.join(labels, "page_id", "left"))
    predictions = _classify(pages, range(1, max(len(classes), 1) + 1))
    return predictions.select(
        "page_id",
        "fold",
        try_element_at(class_names, "label").alias("actual"),
        try_element_at(class_names, "choice").alias("predicted"),
    )


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled pages and the prediction accuracy for each fold."""
    return (
        predictions.where("actual IS NOT NULL")
        .groupBy("fold")
        .agg(
            expr("count(*) AS n_labelled"),
            expr("avg(int(predicted <=> actual)) AS accuracy"),
        )
    )


def _classify(pages: DataFrame, labels: range) -> DataFrame:
    """Add a ``choice`` column with the highest-scoring label for each page's terms."""
    occurrences = pages.select(
        "page_id", "fold", "label", explode("terms").alias("term")
    )
    weights = materialize(
        _compute_term_weights(occurrences.where("label IS NOT NULL"), labels)
    )
    weight_sums = (
        skew_safe_join(occurrences, weights, ["fold", "term"])
        .groupBy("page_id")
        .agg(
            array([F.sum(f"weight_{label}") for label in labels]).alias("evidence"),
            count("*").alias("known_terms"),
        )
    )
    class_stats = _compute_class_stats(pages.where("label IS NOT NULL"), weights)
    best_label_expr = """array_max(transform(options, class -> struct(
        nvl(evidence[class.label - 1] + known_terms * class.per_term, 0) AS likelihood,
        class.members AS members, class.label AS label))).label"""
    scored = skew_safe_join(
        pages.drop("terms").join(weight_sums, "page_id", "left"),
        class_stats,
        "fold",
        "left",
    )
    return scored.withColumn("choice", expr(best_label_expr))


def _compute_term_weights(labelled_terms: DataFrame, labels: range) -> DataFrame:
    """Compute label weights per ``fold`` and ``term``. Terms rare in other classes weigh more."""
    counts = replicate_to_training_folds(
        labelled_terms.groupBy("term", "fold", "label").count()
    )
    weight_exprs = [
        f"bigint({_FIXED_POINT_SCALE} * ln((1 + sum(count)) / (1 + sum(if(label = {label}, 0, count)))))"
        f" AS weight_{label}"
        for label in labels
    ]
    return counts.groupBy("fold", "term").agg(*map(expr, weight_exprs))


def _compute_class_stats(labelled_pages: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per ``fold``, with the classes in its training data listed in ``options``.

    Each entry has the class size in ``members`` and a ``per_term`` offset that normalizes for the
    amount of text in the other classes.
    """
    page_lengths = replicate_to_training_folds(
        labelled_pages.selectExpr("fold", "label", "size(terms) AS length")
    )
    class_counts = page_lengths.groupBy("fold", "label").agg(
        expr("count(*) AS members"),
        expr("sum(sum(length)) OVER (PARTITION BY fold) - sum(length) AS elsewhere"),
    )
    vocab_sizes = weights.groupBy("fold").agg(expr("count(*) AS vocabulary"))
    normalizer_expr = (
        f"bigint({_FIXED_POINT_SCALE} * ln(elsewhere + vocabulary)) AS per_term"
    )
    return (
        class_counts.join(vocab_sizes, "fold", "left")
        .groupBy("fold")
        .agg(
            expr(f"collect_list(struct(label, members, {normalizer_expr})) AS options")
        )
    )
