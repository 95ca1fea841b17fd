"""Tests that sequence packing preserves all tokens, respects limits and wastes little capacity."""

import math
from collections import defaultdict

import numpy as np
import pytest

from linkloom.llm.packing import (
    SequenceCapacity,
    pack_best_fit,
    pack_documents,
    assemble_sequences,
)
from linkloom.llm.queries import WORD_TOKENIZER
from linkloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.packed import assert_packed

EOS_TOKEN_ID = 1


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(), SequenceCapacity(512, documents=3, attention=300**2)],
)
def test_packs_all_tokens_within_capacity_limits(docs, texts, word_ids, capacity):
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    packed_df = pack_documents(
        docs, tokenizer, EOS_TOKEN_ID, capacity, block_bytes=200_000
    )
    token_ids = {
        doc_id: [*word_ids(text), EOS_TOKEN_ID] for doc_id, text in texts.items()
    }
    chunks_by_sequence = assert_packed(packed_df.collect(), token_ids, capacity)
    assert {
        row.sequence_id: tuple(row[1:])
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            [chunk.doc_id for chunk in chunks],
            [chunk.length for chunk in chunks],
            b"".join(chunk.token_ids for chunk in chunks),
        )
        for sequence_id, chunks in chunks_by_sequence.items()
    }


def test_packing_plan_is_independent_of_partitioning(docs):
    coalesced_plan, repartitioned_plan = (
        sorted(
            pack_documents(
                df, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID, with_ids=False
            ).collect()
        )
        for df in (docs.coalesce(1), docs.repartition(5, "text"))
    )
    assert coalesced_plan == repartitioned_plan


def test_best_fit_selects_bin_with_smallest_residual_norm():
    capacity = SequenceCapacity(128, documents=4, attention=2**13, weights=(1, 0.5, 2))
    lengths = np.random.default_rng(1).integers(1, 91, 400)
    bins, expected = defaultdict(list), []

    def compute_residual_norm(contents):
        used = (sum(contents), len(contents), sum(length**2 for length in contents))
        residual = [1 - amount / limit for amount, limit in zip(used, capacity.limits)]
        return (
            math.inf
            if min(residual) < 0
            else np.dot(capacity.weights, np.square(residual))
        )

    for length in lengths:
        norms = {
            bin_id: compute_residual_norm([*contents, length])
            for bin_id, contents in bins.items()
        }
        best_bin = min(
            (n for n in norms if norms[n] < math.inf), key=norms.get, default=len(bins)
        )
        expected.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    assert list(zip(*pack_best_fit(lengths, capacity))) == expected


def test_sequence_count_is_near_optimal_for_typical_lengths():
    lengths = np.random.default_rng(2).lognormal(6.3, 1, 5000).clip(1, 4096).astype(int)
    sequence_ids, _ = pack_best_fit(np.sort(lengths)[::-1], SequenceCapacity())
    assert sequence_ids.max() + 1 <= 1.003 * math.ceil(lengths.sum() / 4096)


def test_empty_input_returns_no_rows(no_docs):
    packed_df = pack_documents(
        no_docs, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []


def test_empty_texts_fill_one_sequence_with_one_token_each(spark):
    docs = spark.range(4096).selectExpr("id AS doc_id", "'' AS text")
    [sequence] = assemble_sequences(
        pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)
    ).collect()
    assert sequence.doc_ids == list(range(4096))
