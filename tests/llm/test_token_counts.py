"""Tests that token counts match unigram tokenizers, including ties and unknown characters."""

import random
from collections import Counter
from ctypes import c_float
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers.models import Unigram

from linkloom.llm.queries import SCORED_PIECES
from linkloom.llm.token_counts import SentencePieceCounter, UnigramCounter, count_tokens
from linkloom.llm.tokenizing import resolve_tokenizer_path


def build_unigram_model(
    scores: dict[str, float], byte_fallback: bool
) -> SentencePieceProcessor:
    """Build a SentencePiece unigram model from synthetic pieces and scores."""
    model = proto.ModelProto()
    piece_types = proto.ModelProto.SentencePiece
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.add_dummy_prefix = (
        model.normalizer_spec.remove_extra_whitespaces
    ) = False
    model.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    for piece, score in scores.items():
        model.pieces.add(piece=piece.replace(" ", "▁"), score=score)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.lists(st.text("ab é\n🙂", max_size=30), min_size=1, max_size=8),
    st.booleans(),
)
def test_counts_match_sentencepiece_with_frequent_score_ties(
    scores, texts, byte_fallback
):
    model = build_unigram_model(scores, byte_fallback)
    for counter_cls in (UnigramCounter, SentencePieceCounter):
        counts = counter_cls(scores, byte_fallback).count(pa.array(texts))
        assert counts.tolist() == [len(model.encode(text)) for text in texts]


@pytest.mark.parametrize("cost", [2, 500, 60_000])
def test_long_text_counts_match_sentencepiece_with_rounding_sensitive_scores(
    spark, tmp_path, cost
):
    rng = random.Random(cost)
    pieces = ["".join(rng.choices("abc ", k=rng.randint(1, 4))) for _ in range(400)]
    scores = {
        piece: -cost * len(piece) * rng.uniform(0.99999, 1.00001) for piece in pieces
    }
    model = build_unigram_model(scores, byte_fallback=False)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.serialized_model_proto())
    texts = [
        "".join(rng.choices("aaabbbccc z", k=size)) for size in (0, 1, 3000, 150_000)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = dict(count_tokens(docs, str(path)).collect())
    assert counts == {
        doc_id: len(model.encode(text)) for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("cost", [-2, 0.01, 2, 37, 500, 60_000])
def test_cached_word_counts_match_sentencepiece_at_any_position(cost, byte_fallback):
    rng = random.Random(cost)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(200)]
    pieces = [" ", *stems, *(f" {stem}" for stem in stems[:60])]
    # Scores with few significant bits often sum to exactly halfway between two float32 values.
    deltas = [sign * 2.0**-bit for sign in (-1, 1) for bit in range(7, 22)]
    scores = {
        piece: c_float(-cost * (len(piece) + rng.choice(deltas))).value
        for piece in pieces
    }
    words = [
        "".join(rng.choices("aaabbbcccé", k=rng.choice([1, 3, 6, 9, 40])))
        for _ in range(80)
    ]
    texts = [
        " ".join(rng.choices(words, k=size)) for size in (*range(200), 3000, 20_000)
    ]
    model = build_unigram_model(scores, byte_fallback)
    counts = SentencePieceCounter(scores, byte_fallback).count(pa.array(texts))
    assert counts.tolist() == [len(model.encode(text)) for text in texts]


def test_word_with_large_score_margin_is_recomputed_only_on_score_reset():
    counter = SentencePieceCounter(
        {" ": -3.5, "a": -4.25, " a": -6.125}, byte_fallback=False
    )
    with patch.object(
        counter, "_rounded_viterbi", wraps=counter._rounded_viterbi
    ) as viterbi_spy:
        assert counter.count(pa.array([" aa" * 50_000])).tolist() == [100_000]
    assert viterbi_spy.call_count == 5


def test_tie_break_prefers_longest_final_piece_over_fewer_tokens():
    scores = {"a": -1, "b": -1, "cd": -2, "abc": -3, "d": -1}
    assert UnigramCounter(scores, byte_fallback=True).count(
        pa.array(["abcd"])
    ).tolist() == [3]


def reference_token_counts(texts) -> list[int]:
    """Count tokens with the tokenizers Unigram model and the ``SCORED_PIECES`` vocabulary."""
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(SCORED_PIECES))
    vocab = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(processor.get_piece_size())
    ]
    model = Unigram(vocab, processor.unk_id(), byte_fallback=True)
    return [len(model.tokenize(processor.normalize(text or ""))) for text in texts]


def test_counts_match_tokenizers_library_for_every_row(docs, rows):
    doc_ids, texts = zip(*rows)
    actual = count_tokens(docs, resolve_tokenizer_path(SCORED_PIECES)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        zip(doc_ids, reference_token_counts(texts))
    )


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, resolve_tokenizer_path(SCORED_PIECES)).collect() == []
