"""Queries that train models on wiki data and relevance judgments."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import searching, training
from linkloom.learning import missing_links, missing_views
from linkloom.queries import inputs
from linkloom.scratch import materialize, new_path
from linkloom.search.indexes import term_index
from linkloom.search.retrieval import extract_query_terms
from linkloom.sources.wiki import Wiki


def learn_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit weights for text match, PageRank, views, edits and text size to the relevance grades."""
    return training.learn_weights(
        spark, *_load_training_inputs(Wiki(spark, folder)), new_path(spark)
    )


def search_with_learned_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents per saved query, scored with the learned weights."""
    wiki = Wiki(spark, folder)
    weights_path = new_path(spark)
    documents = materialize(inputs.saved_documents(wiki))
    queries = wiki.search_queries
    training.learn_weights(spark, documents, queries, wiki.judgments, weights_path)
    postings = term_index(documents, extract_query_terms(queries))
    return searching.answer_queries(
        spark, queries, postings, documents, new_path(spark), weights_path
    )


def learned_reranking(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each judged result's grade using a model trained with its query held out."""
    return training.train_reranker(
        spark, *_load_training_inputs(Wiki(spark, folder)), new_path(spark)
    )


def estimate_missing_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log view count, imputed where the saved count is missing."""
    wiki = Wiki(spark, folder)
    features = inputs.saved_features(wiki)
    scores = inputs.saved_scores(wiki)
    return missing_views.impute_missing_views(features, scores)


def predict_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each article into one of the twenty largest categories using only its text."""
    wiki = Wiki(spark, folder)
    return training.assign_categories(
        spark, wiki.markup, wiki.redirects, new_path(spark)
    )


def suggest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to five of the most likely missing links per article, with the reasons."""
    wiki = Wiki(spark, folder)
    return missing_links.suggest_links(inputs.article_markup(wiki), inputs.edges(wiki))


def _load_training_inputs(wiki: Wiki) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs.saved_documents(wiki), wiki.search_queries, wiki.judgments
