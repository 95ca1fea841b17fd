"""Tests that byte-level BPE matches tiktoken and round-trips to the original bytes."""

import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode,
    encode,
    read_ranks,
)
from linkloom.llm.queries import BYTE_RANKS
from linkloom.llm.rank_queue import RankQueue
from linkloom.llm.tokenizing import resolve_tokenizer_path


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encode_matches_tiktoken_and_round_trips(docs, rows, name):
    path = resolve_tokenizer_path(name)
    reference_encode = make_reference_encoder(read_ranks(path))
    actual = encode(docs, path, round_trip=True).collect()
    assert Counter(
        (doc_id, tuple(ids), raw.decode()) for doc_id, ids, raw in actual
    ) == Counter(
        (doc_id, tuple(reference_encode(text or "")), text or "")
        for doc_id, text in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab ", min_size=2, max_size=5), unique=True, min_size=5, max_size=40
    ),
    st.lists(
        st.text("aab \n's\N{NO-BREAK SPACE}", max_size=40), min_size=1, max_size=5
    ),
    st.text("ab", min_size=20, max_size=60),
    st.sampled_from([SPLIT_PATTERN, r"(?s).+"]),
)
def test_merges_match_tiktoken_for_arbitrary_rank_order(
    tokens, texts, long_word, pattern
):
    # The vocabulary is synthetic, so a token may have a higher merge priority than its own parts.
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    actual = BytePairCodec(ranks, pattern).encode(pa.array([*texts, long_word]))
    assert actual.to_list().to_pylist() == list(
        map(make_reference_encoder(ranks, pattern), [*texts, long_word])
    )


def test_splitting_matches_tiktoken_for_new_unicode_letters_and_digits():
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "é's",
        *(
            f"{character}'s"
            for character in alphanumerics
            if not character.isprintable()
        ),
    ]
    actual = BytePairCodec(ranks).encode(pa.array(texts))
    assert actual.to_list().to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_very_long_pre_tokens():
    ranks = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    letters = "".join(random.Random(1).choices("etaoinshr", k=200_000))
    texts = [letters, "a" * 200_001, "=" * 100_000, "1234567890" * 10_000]
    actual = BytePairCodec(ranks).encode(pa.array(texts))
    assert actual.to_list().to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_rank_queue_pops_in_ascending_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 0, 64, 300_000]), np.arange(6))
    assert queue.pop()[0] == 0
    queue.push(np.array([63]), np.array([9]))
    popped = [queue.pop() for _ in range(4)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (63, [9]),
        (64, [1, 4]),
        (4096, [2]),
        (299_999, [0]),
    ]
    assert not queue


def test_decode_handles_null_and_unknown_ids(spark):
    path = resolve_tokenizer_path(BYTE_RANKS)
    hello_id = read_ranks(path)[b"hello"]
    input_rows = [
        (1, None),
        (2, []),
        (3, [hello_id, None, -1, 10**6]),
        (None, [hello_id]),
    ]
    decoded_df = decode(
        spark.createDataFrame(input_rows, "doc_id long, token_ids array<int>"), path
    )
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    assert dict(decoded_df.collect()) == {
        1: b"",
        2: b"",
        3: b"hello" + 2 * replacement,
        None: b"hello",
    }


def test_encode_replaces_invalid_utf8(spark):
    # The text is deliberately corrupted for the test.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    [row] = encode(
        invalid_df, resolve_tokenizer_path(BYTE_RANKS), round_trip=True
    ).collect()
    assert row.decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"


def test_empty_input_returns_no_rows(no_docs):
    path = resolve_tokenizer_path(BYTE_RANKS)
    assert decode(encode(no_docs, path), path).collect() == []
