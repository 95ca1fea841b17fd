"""Queries that score, index and search the published documents."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import searching
from linkloom.queries import inputs
from linkloom.scratch import materialize, new_path
from linkloom.search import evaluation, indexes, retrieval, signals, stems
from linkloom.sources.wiki import Wiki


def blended_score(spark: SparkSession, folder: str) -> DataFrame:
    """Blend each document's PageRank, views, edits and text size into a score from 0 to 1."""
    signals_df = _load_documents(spark, folder).select("page_id", *signals.SIGNALS)
    return signals.blend_signals(signals_df).select("page_id", "blended")


def signal_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise rank correlations between signals to assess their redundancy."""
    return signals.compute_correlations(_load_documents(spark, folder))


def approx_signal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percentiles of each signal to guide feature scaling."""
    return signals.estimate_quantiles(_load_documents(spark, folder))


def term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index of term frequencies per document."""
    return searching.build_term_index(
        spark, _load_documents(spark, folder), new_path(spark)
    )


def morpheme_index(spark: SparkSession, folder: str) -> DataFrame:
    """Count stem occurrences per document, including compounds and forms with particles."""
    postings = materialize(indexes.term_index(_load_documents(spark, folder)))
    vocabulary = stems.vocabulary(postings)
    return stems.build_stem_index(
        postings, stems.stem_terms(vocabulary.select("term"), vocabulary)
    )


def split_compounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Hangul word in the documents with its count and best segmentation."""
    return searching.split_compounds(
        spark, _load_documents(spark, folder), new_path(spark)
    )


def title_autocomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five title suggestions for each prefix of up to three characters."""
    return searching.build_suggestions(
        spark, _load_documents(spark, folder), new_path(spark)
    )


def search_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents per saved query, ranked by text match times blended score."""
    return retrieval.search(*_load_search_inputs(Wiki(spark, folder)))


def search_bm25(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents per saved query, ranked by BM25 times blended score."""
    return retrieval.search_bm25(*_load_search_inputs(Wiki(spark, folder)))


def search_by_stem(spark: SparkSession, folder: str) -> DataFrame:
    """Search like :func:`search_top_k`, but also match inflected forms and compounds."""
    wiki = Wiki(spark, folder)
    postings, documents = indexes.build_search_tables(inputs.saved_documents(wiki))
    return retrieval.search_by_stem(
        retrieval.extract_query_terms(wiki.search_queries), postings, documents
    )


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find all documents that contain a multi-word saved query as an exact phrase."""
    wiki = Wiki(spark, folder)
    return retrieval.phrase_search(wiki.search_queries, inputs.saved_documents(wiki))


def search_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-query NDCG@10 for :func:`search_top_k` against the relevance judgments."""
    wiki = Wiki(spark, folder)
    hits = search_top_k(spark, folder)
    return evaluation.evaluate_search_quality(wiki.search_queries, hits, wiki.judgments)


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.saved_documents(Wiki(spark, folder))


def _load_search_inputs(wiki: Wiki) -> tuple[DataFrame, DataFrame, DataFrame]:
    query_terms = retrieval.extract_query_terms(wiki.search_queries)
    return query_terms, *indexes.build_search_tables(
        inputs.saved_documents(wiki), query_terms
    )
