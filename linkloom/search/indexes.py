"""Lookup tables over search documents: postings and title suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, explode, expr, size

from linkloom.functions.text import terms
from linkloom.operators.joins import skew_safe_join
from linkloom.operators.ordering import top_per_group
from linkloom.search.signals import SIGNALS, blend_signals


def document_terms() -> Column:
    """Tokenize a document's title followed by its description."""
    return terms("concat_ws(' ', title, description)")


def term_index(documents: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build postings (``term``, ``page_id``, ``tf``), optionally restricted to a ``vocabulary``."""
    occurrences = documents.select(explode(document_terms()).alias("term"), "page_id")
    if vocabulary is not None:
        occurrences = skew_safe_join(
            occurrences, vocabulary.select("term").distinct(), "term", "left_semi"
        )
    return occurrences.groupBy("term", "page_id").agg(expr("count(*) AS tf"))


def build_search_tables(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build the :func:`term_index` and a per-document table of blended signals and ``length``.

    Length is measured in terms. Both tables come from one pass over the text and are materialized
    without it. Each document's statistics are carried in an extra posting for the empty term.
    """
    tokenized = documents.select("page_id", *SIGNALS, document_terms().alias("terms"))
    occurrences = tokenized.withColumn("length", size("terms")).select(
        "*", explode(array_prepend("terms", "")).alias("term")
    )
    stat_columns = (*SIGNALS, "length")
    stat_exprs = (f"if(term = '', {name}, NULL) AS {name}" for name in stat_columns)
    term_rows = occurrences.selectExpr("term", "page_id", *stat_exprs)
    if vocabulary is not None:
        allowed_terms = vocabulary.select("term").union(
            documents.sparkSession.sql("SELECT ''")
        )
        term_rows = skew_safe_join(
            term_rows, allowed_terms.distinct(), "term", "left_semi"
        )
    stat_aggs = (F.max(name).alias(name) for name in stat_columns)
    materialized = blend_signals(
        term_rows.groupBy("term", "page_id").agg(expr("count(*) AS tf"), *stat_aggs)
    )
    postings = materialized.where("term <> ''").select("term", "page_id", "tf")
    return postings, materialized.where("term = ''").drop("term", "tf")


def build_title_suggestions(
    documents: DataFrame, max_prefix: int = 3, k: int = 5
) -> DataFrame:
    """Return the top ``k`` documents by ``blended`` score for each lowercase title ``prefix``.

    Prefixes are at most ``max_prefix`` characters long.
    """
    lengths_sql = f"explode(sequence(1, least({int(max_prefix)}, length(lower(title))))) AS length"
    prefixes = (
        documents.where("title <> ''")
        .selectExpr("page_id", "title", "blended", lengths_sql)
        .selectExpr("*", "left(lower(title), length) AS prefix")
    )
    suggestions = top_per_group(prefixes, "prefix", k, "round(blended, 9)", "page_id")
    return suggestions.select("prefix", "place", "page_id", "title")
