"""Tests that pruned BM25 search returns the same hits as scoring every document."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from linkloom.llm import lexical_search
from linkloom.llm.corpus import total_bytes
from linkloom.llm.lexical_search import Bm25, search
from linkloom.llm.norm_buckets import TopProducts, Vectors
from linkloom.llm.ragged import RaggedArray
from tests.llm import brute_force, corpora


def create_queries_df(spark, rows):
    return corpora.create_documents_df(spark, rows).withColumnRenamed(
        "doc_id", "query_id"
    )


def to_sparse_vectors(matrix: np.ndarray) -> Vectors:
    rows, cols = matrix.nonzero()
    return Vectors(
        RaggedArray.of_lengths(cols, (matrix > 0).sum(axis=1)), matrix[rows, cols]
    )


@pytest.mark.parametrize(
    ("k", "bm25", "block_bytes"), [(50, Bm25(), 2**21), (3, Bm25(12, 100), 50_000)]
)
def test_hits_match_brute_force_regardless_of_block_size(
    spark, docs, texts, k, bm25, block_bytes
):
    sampled_texts = random.Random(5).sample(list(texts.values()), 25)
    queries = [*corpora.EDGE_CASE_TEXTS, *sampled_texts, max(texts.values(), key=len)]
    queries = [
        *enumerate([*queries, "unknown", "AN an, an_ber"]),
        (6, "two"),
        (None, "one"),
    ]
    hits_df = search(docs, create_queries_df(spark, queries), k, bm25, block_bytes)
    params = k, bm25.k1_tenths, bm25.b_percent
    assert sorted(hits_df.collect()) == brute_force.bm25_top_k(
        texts, corpora.deduplicate_by_id(queries), *params
    )


@pytest.mark.parametrize(("vocabulary_bytes", "passes"), [(2**20, 1), (1, 3)])
def test_query_blocks_share_corpus_scan_when_vocabulary_fits(
    spark, vocabulary_bytes, passes
):
    rng = random.Random(8)
    words = [f"w{n:03}" for n in range(300)]
    texts = {n: " ".join(rng.choices(words, k=rng.randint(0, 30))) for n in range(400)}
    queries = {n: " ".join(rng.sample(words, 4)) + " " for n in range(30)}
    docs = corpora.create_documents_df(spark, [*texts.items()])
    queries_df = create_queries_df(spark, [*queries.items()])
    block_bytes = total_bytes(queries_df) // 3 + 1
    with patch.object(
        lexical_search, "map_texts", wraps=lexical_search.map_texts
    ) as spy_map_texts:
        hits_df = search(
            docs,
            queries_df,
            5,
            block_bytes=block_bytes,
            vocabulary_bytes=vocabulary_bytes,
        )
    assert sorted(hits_df.collect()) == brute_force.bm25_top_k(
        texts, queries, 5, 20, 50
    )
    assert spy_map_texts.call_count == passes


def test_ties_break_by_doc_id_and_term_in_all_documents_has_no_hits(spark):
    rows = [
        (n, "common copy" if n % 3 else f"common word{n}") for n in range(3000, 0, -1)
    ]
    queries = [(1, "copy common"), (2, "common")]
    hits = search(
        corpora.create_documents_df(spark, rows), create_queries_df(spark, queries), k=4
    ).collect()
    assert sorted(row[:3] for row in hits) == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 3, 4),
        (1, 4, 5),
    ]


def test_empty_corpus_vocabulary_or_queries_return_no_rows(spark, docs, no_docs):
    no_terms_df = corpora.create_documents_df(spark, [(1, None), (2, "?!")])
    for corpus, queries in (
        (no_docs, [(1, "one")]),
        (no_terms_df, [(1, "one")]),
        (docs, []),
    ):
        assert search(corpus, create_queries_df(spark, queries)).collect() == []


def test_length_normalization_does_not_overflow_on_large_inputs():
    assert Bm25().length_percents(np.array([10**8]), 10**11, 10**13).tolist() == [
        50_000_050
    ]


@pytest.mark.parametrize("largest", [2, 10**6])
def test_norm_buckets_return_exact_top_k_with_little_rescoring(largest):
    rng = np.random.default_rng(largest)
    frequencies = 1 / np.arange(1, 301)
    items = rng.integers(1, largest + 1, (6000, 300)) * (
        rng.random((6000, 300)) < 3 * frequencies
    )
    queries = (-1000 * np.log(frequencies)).astype(int) * (
        rng.random((40, 300)) < 2 * frequencies
    )
    ids = rng.permutation(6000)
    top_k = TopProducts(to_sparse_vectors(queries), 10)
    for batch in np.array_split(np.arange(6000), 3):
        top_k.offer(ids[batch], to_sparse_vectors(items[batch]))
    expected = [
        [query, ids[item], products[item]]
        for query, products in enumerate(queries @ items.T)
        for item in np.lexsort((ids, -products))[:10]
    ]
    assert top_k.hits.T.tolist() == expected
    assert top_k.rescored < 0.05 * len(queries) * len(items)


def test_low_norm_bucket_is_pruned():
    top_k = TopProducts(to_sparse_vectors(np.array([[3, 4]])), 1)
    top_k.offer(
        np.arange(564), to_sparse_vectors(np.array([[5, 5]] * 500 + [[30, 40]] * 64))
    )
    assert top_k.hits.T.tolist() == [[0, 500, 250]] and top_k.rescored == 64
