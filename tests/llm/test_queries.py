"""Tests for the built-in queries on a sample corpus, against reference SQL and tokenizer libraries."""

import hashlib
import math
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from linkloom.llm import definitions, queries
from linkloom.llm.byte_bpe import read_ranks
from linkloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.packed import assert_packed
from tests.llm.test_byte_bpe import make_reference_encoder
from tests.llm.test_token_counts import reference_token_counts


@pytest.fixture(scope="module")
def folder(sample):
    return sample("sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for table in ("documents", "labels", "conversations", "benchmark"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return lambda statement: sorted(connection.sql(statement).fetchall())


@pytest.fixture(scope="module")
def corpus(sql):
    return dict(sql("SELECT doc_id, coalesce(text, '') FROM documents"))


@pytest.fixture(scope="module")
def corpus_ids(corpus, word_ids):
    return {doc_id: word_ids(text) for doc_id, text in corpus.items()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_duplicates", "repeated_passages"]
)
def test_deduplication_matches_reference_sql(spark, folder, sql, name):
    actual = getattr(queries, name)(spark, folder).collect()
    assert sorted(actual) == sql(getattr(definitions, name.upper()))


def test_benchmark_query_matches_reference_sql(spark, folder, sql):
    actual = queries.benchmark_matches(spark, folder).collect()
    assert sorted(actual) == sql(definitions.BENCHMARK_MATCHES)


def test_simhash_components(spark, folder, corpus):
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in corpus.items()}
    groups = brute_force.assign_component_ids(hashes, brute_force.close_pairs(hashes))
    expected = [
        (doc_id, f"{bits:016x}", groups[doc_id]) for doc_id, bits in hashes.items()
    ]
    assert sorted(queries.simhash_components(spark, folder).collect()) == expected


def test_stored_tokens(spark, folder, corpus_ids):
    ids = [np.array([*tokens, 2], "<u4") for tokens in corpus_ids.values()]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        corpus_ids, offsets, map(len, ids), (zlib.crc32(row.tobytes()) for row in ids)
    )
    assert sorted(queries.stored_tokens(spark, folder).collect()) == list(expected)


def test_byte_pair_round_trip(spark, folder, corpus):
    encode = make_reference_encoder(
        read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS))
    )
    assert sorted(queries.byte_pair_round_trip(spark, folder).collect()) == [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in corpus.items()
    ]


def test_packing_plan(spark, folder, corpus_ids):
    ids = {doc_id: [*tokens, 1] for doc_id, tokens in corpus_ids.items()}
    packed = assert_packed(queries.packing_plan(spark, folder).collect(), ids)
    assert len(packed) <= math.ceil(sum(map(len, ids.values())) / 4096) + 1


def test_token_counts(spark, folder, corpus):
    counts = dict(queries.token_counts(spark, folder).collect())
    assert counts == dict(zip(corpus, reference_token_counts(corpus.values())))


def test_formatted_chats(spark, folder, sql):
    replies_expr = (
        "list(text || e'<|im_end|>\\n' ORDER BY turn) FILTER (role = 'assistant')"
    )
    expected = dict(
        sql(
            f"SELECT conv_id, coalesce({replies_expr}, []) FROM conversations GROUP BY 1"
        )
    )
    chats = queries.formatted_chats(spark, folder).collect()
    actual = {
        row.conv_id: [row.text[slice(*span)] for span in row.reply_spans]
        for row in chats
    }
    assert actual == expected


def test_quality_scores_are_accurate_on_held_out_labels(spark, folder, sql, corpus):
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    scores = queries.quality_scores(spark, folder).collect()
    assert sorted(row.doc_id for row in scores) == list(corpus)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
