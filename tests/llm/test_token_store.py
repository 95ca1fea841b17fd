"""Tests that token stores round-trip token IDs and serve queries from their wavelet matrices."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkloom.llm.queries import WORD_TOKENIZER
from linkloom.llm.token_store import TokenStore, write_token_store
from linkloom.llm.tokenizing import TOKEN_ID_DTYPE, token_ids, resolve_tokenizer_path
from linkloom.llm.wavelet import WaveletMatrix
from linkloom.llm.words import WordCache

EOS_TOKEN_ID = 2
# Letters that decompose under Unicode normalisation, other edge cases, and a special token.
EDGE_CASE_FRAGMENTS = [
    *"aB.,!? \n's1İẞΣ가\u0958\u0301\xa0\x1c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    write_token_store(
        docs,
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
        shard_tokens=30_000,
    )
    return path


@pytest.fixture(scope="module")
def stream(texts, word_ids):
    """Return the expected (position, document ID, offset, token ID) for every token."""
    tokens = [
        (doc_id, *entry)
        for doc_id in texts
        for entry in enumerate([*word_ids(texts[doc_id]), EOS_TOKEN_ID])
    ]
    return [(position, *token) for position, token in enumerate(tokens)]


def test_documents_round_trip_in_order(spark, folder, texts, word_ids):
    actual = sorted(TokenStore(spark, folder).documents().collect())
    position = 0
    assert [row.doc_id for row in actual] == list(texts)
    for doc_id, start, n_tokens, packed_ids in actual:
        expected_ids = [*word_ids(texts[doc_id]), EOS_TOKEN_ID]
        assert (start, n_tokens) == (position, len(expected_ids))
        assert np.frombuffer(packed_ids, TOKEN_ID_DTYPE).tolist() == expected_ids
        position += len(expected_ids)


def test_store_has_one_file_per_shard_and_is_smaller_than_raw_ids(
    folder, texts, stream
):
    files = sorted(Path(folder).glob("*.parquet"))
    shards = [pq.read_table(file).to_pylist() for file in files]
    assert len(shards) > 3
    assert [doc_id for [shard] in shards for doc_id in shard["doc_ids"]] == list(texts)
    assert sum(file.stat().st_size for file in files) < 1.5 * len(stream)


def test_range_reads_counts_and_occurrences_match_token_stream(spark, folder, stream):
    store = TokenStore(spark, folder)
    start = 25_000
    end = 70_000
    assert sorted(store.tokens(start, end).collect()) == stream[start:end]
    assert store.tokens(len(stream), len(stream) + 5).collect() == []
    counts = Counter(token for *_, token in stream[start:end])
    assert dict(store.counts([*counts, 49_000], start, end).collect()) == counts
    assert sorted(store.occurrences(EOS_TOKEN_ID).collect()) == [
        row[:3] for row in stream if row[3] == EOS_TOKEN_ID
    ]


@pytest.mark.parametrize(
    "size, n_ids", [(1, 1), (600, 1), (512, 2), (1025, 257), (200_000, 90_000)]
)
def test_wavelet_matrix_matches_source_array(size, n_ids):
    rng = np.random.default_rng(size)
    ids = (3 * rng.integers(0, n_ids, size)).astype(TOKEN_ID_DTYPE)
    matrix = WaveletMatrix.of(ids)
    positions = rng.integers(0, size, 300)
    assert (matrix.to_array() == ids).all()
    assert (matrix.access(positions) == ids[positions]).all()
    for token in [1, ids[-1], *ids[:20]]:
        start, end = sorted(rng.integers(0, size + 1, 2))
        assert matrix.count(token, start, end) == (ids[start:end] == token).sum()
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=8).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_ids, sample_texts):
    actual = (
        token_ids(
            pa.array(sample_texts), resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
        )
        .to_list()
        .to_pylist()
    )
    assert actual == [[*word_ids(text), EOS_TOKEN_ID] for text in sample_texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts(texts):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    sample_texts = list(texts.values())[:60]
    expected = Tokenizer.from_file(path).encode_batch(
        sample_texts, add_special_tokens=False
    )
    actual = token_ids(pa.array(sample_texts), path, EOS_TOKEN_ID).to_list().to_pylist()
    assert actual == [[*encoding.ids, EOS_TOKEN_ID] for encoding in expected]


def test_cache_eviction_retains_recently_used_words():
    cache_misses = Counter()

    def compute_lengths(words):
        cache_misses.update(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=1000)
    for batch_id in [*range(50), 0]:
        words = [*(f"{batch_id}-{n}" for n in range(20)), "the"]
        assert cache(pa.array(words)).to_pylist() == [len(word) for word in words]
    assert (cache_misses["the"], cache_misses["0-19"]) == (1, 2)


def test_empty_input_creates_empty_store(no_docs, out):
    store = write_token_store(
        no_docs, out, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    assert store.documents().collect() == store.counts([EOS_TOKEN_ID]).collect() == []
