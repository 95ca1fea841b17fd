"""Tests that top-k pruning preserves search results and skips most postings of high-frequency terms."""

import random

import pytest
from pyspark.sql.functions import expr

from linkloom.queries.searching import search_top_k
from linkloom.search import retrieval
from linkloom.sources import schemas
from tests.support import (
    assert_same_rows,
    defined,
    create_df,
    get_physical_plan,
    collect_rows,
)

QUERIES = [
    "the",
    "the rare7",
    "rare1 rare2 the of",
    "of the",
    "rare3",
    "unknown the",
    "unknown",
]


@pytest.fixture(autouse=True)
def prune_at_any_size(monkeypatch):
    monkeypatch.setattr(retrieval, "_MIN_SIZE_TO_PRUNE", 0)


@pytest.fixture(scope="module")
def wanted(spark):
    return retrieval.extract_query_terms(
        create_df(spark, enumerate(QUERIES), schemas.SEARCH_QUERIES)
    )


@pytest.fixture(scope="module")
def postings(spark):
    rng = random.Random(1)
    page_terms = (
        (page, ["the", f"rare{page % 500}", "of"][: 2 + page % 2])
        for page in range(4000)
    )
    rows = [
        (term, page, rng.randint(1, 4)) for page, terms in page_terms for term in terms
    ]
    return create_df(spark, rows, schemas.POSTINGS)


def documents(spark, blended_expr: str):
    return spark.range(4000).selectExpr(
        "id AS page_id", f"double({blended_expr}) AS blended"
    )


@pytest.mark.parametrize(
    "blended",
    ["pmod(hash(id), 1000) / 1000", "0.5 + id * 1E-13", "if(id < 5, 1, -(id % 3))"],
)
def test_pruned_search_matches_exhaustive_scoring(spark, wanted, postings, blended):
    inputs = wanted, postings, documents(spark, blended)
    unpruned_df = retrieval.search(*inputs, relevance=expr("blended * text_match"))
    assert_same_rows(retrieval.search(*inputs), unpruned_df)


def test_pruning_limits_candidates_for_high_frequency_terms(spark, wanted, postings):
    candidates_df = retrieval.find_top_k_candidates(
        wanted, postings, documents(spark, "pmod(hash(id), 1000)"), 10
    )
    counts_by_query = dict(collect_rows(candidates_df.groupBy("query_id").count()))
    assert (
        10 <= counts_by_query[0] == counts_by_query[5] <= 15
        and counts_by_query[1] <= 25
        and counts_by_query[3] < 1500
    )


def test_pruned_search_matches_reference_on_sample_wiki(spark, sample):
    hits_df = search_top_k(spark, sample("sf0.01"))
    assert "commoner" in get_physical_plan(hits_df)
    assert_same_rows(hits_df, defined(sample("sf0.01"), "search_top_k"))
