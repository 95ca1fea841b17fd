"""Jobs that index published documents and run batch queries against the index."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.learning.ridge import MODEL_SCHEMA, LinearModel
from linkloom.operators.links import filter_articles
from linkloom.operators.templates import parse_template_fields
from linkloom.search import compounds, indexes, retrieval, signals
from linkloom.sinks import outputs
from linkloom.sources import schemas
from linkloom.sources.files import Source, read_table
from linkloom.sources.saved import read_documents


def build_term_index(spark: SparkSession, documents: Source, output: str) -> DataFrame:
    """Write the documents' postings. Each file is sorted by term to enable data skipping."""
    postings = indexes.term_index(read_documents(spark, documents))
    return outputs.write_table(
        postings.sortWithinPartitions("term"), output, replace=True
    )


def build_suggestions(spark: SparkSession, documents: Source, output: str) -> DataFrame:
    """Write the top five titles for every prefix of up to three characters."""
    blended = signals.blend_signals(
        read_documents(spark, documents).drop("description")
    )
    return outputs.write_table(
        indexes.build_title_suggestions(blended), output, replace=True
    )


def split_compounds(
    spark: SparkSession,
    documents: Source,
    output: str,
    word: str = compounds.HANGUL_WORD_PATTERN,
) -> DataFrame:
    """Write a dictionary that maps each word in the documents to its best segmentation.

    ``word`` is the regex that matches a word, by default a sequence of Hangul syllables.
    """
    dictionary = compounds.build_compound_dictionary(
        read_documents(spark, documents), word
    )
    return outputs.write_table(dictionary, output, replace=True)


def extract_template_fields(
    spark: SparkSession, pages: Source, redirects: Source, output: str
) -> DataFrame:
    """Write a table of the fields of all templates in the articles, including infoboxes."""
    tables = read_table(spark, pages, schemas.PAGES), read_table(
        spark, redirects, schemas.LINKS
    )
    return outputs.write_table(
        parse_template_fields(filter_articles(*tables)), output, replace=True
    )


def answer_queries(
    spark: SparkSession,
    queries: Source,
    postings: Source,
    documents: Source,
    output: str,
    model: Source | None = None,
    k: int = 10,
) -> DataFrame:
    """Write the top ``k`` documents for each query, ranked by text match times blended score.

    With ``model``, rank using the weights saved by a training job instead.
    """
    relevance = None
    if model is not None:
        relevance = LinearModel.from_table(
            read_table(spark, model, MODEL_SCHEMA)
        ).prediction
    hits = retrieval.search(
        retrieval.extract_query_terms(
            read_table(spark, queries, schemas.SEARCH_QUERIES)
        ),
        read_table(spark, postings, schemas.POSTINGS),
        signals.blend_signals(
            read_documents(spark, documents).select("page_id", *signals.SIGNALS)
        ),
        k,
        relevance,
    )
    return outputs.write_table(hits, output, replace=True)
