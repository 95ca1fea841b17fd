"""Jobs that train models and save them with evaluation reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.learning import categories, relevance
from linkloom.operators import links, markup
from linkloom.scratch import materialize
from linkloom.session import run_concurrently
from linkloom.sinks import outputs
from linkloom.sources import schemas
from linkloom.sources.files import Source, read_table
from linkloom.sources.saved import read_documents


def learn_weights(
    spark: SparkSession,
    documents: Source,
    queries: Source,
    judgments: Source,
    output: str,
) -> DataFrame:
    """Fit the weights for text match and each signal on relevance judgments, and save them."""
    model = relevance.fit_blend_model(
        _load_examples(spark, documents, queries, judgments)
    )
    return outputs.write_table(model.to_table(spark), output, replace=True)


def train_reranker(
    spark: SparkSession,
    documents: Source,
    queries: Source,
    judgments: Source,
    output: str,
) -> DataFrame:
    """Train and save a relevance model, writing its cross-validation errors to ``OUTPUT.folds``.

    Folds are split by query. Returns every judged result with its out-of-fold predicted grade.
    """
    predictions, model = relevance.cross_validate(
        _load_examples(spark, documents, queries, judgments)
    )
    save = partial(outputs.write_table, replace=True)
    run_concurrently(
        spark,
        partial(save, model.to_table(spark), output),
        partial(
            save,
            relevance.fold_errors(predictions),
            outputs.side_output_path(output, "folds"),
        ),
    )
    return predictions


def assign_categories(
    spark: SparkSession,
    pages: Source,
    redirects: Source,
    output: str,
    classes: int = 20,
) -> DataFrame:
    """Predict and write one of the largest categories for every article, using only its text.

    Per-fold accuracy on the labelled articles is written to ``OUTPUT.folds``.
    """
    articles = links.filter_articles(
        read_table(spark, pages, schemas.PAGES),
        read_table(spark, redirects, schemas.LINKS),
    )
    members = materialize(markup.extract_category_members(articles))
    predictions = categories.predict_categories(
        markup.extract_article_texts(articles),
        members,
        markup.get_largest_categories(members, classes),
    )
    saved_predictions = outputs.write_table(predictions, output, replace=True)
    report_path = outputs.side_output_path(output, "folds")
    outputs.write_table(
        categories.fold_accuracy(saved_predictions), report_path, replace=True
    )
    return saved_predictions


def _load_examples(
    spark: SparkSession, documents: Source, queries: Source, judgments: Source
) -> DataFrame:
    return relevance.build_graded_examples(
        read_table(spark, queries, schemas.SEARCH_QUERIES),
        read_table(spark, judgments, schemas.JUDGMENTS),
        read_documents(spark, documents),
    )
