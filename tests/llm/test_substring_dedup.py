"""Tests that substring deduplication removes exactly the duplicate spans and nothing else."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm import pooling, substring_dedup
from linkloom.llm.corpus import select_texts
from linkloom.llm.pooling import PartialAggregate, pool
from linkloom.llm.substring_dedup import cut_repeats, find_repeated_spans
from linkloom.llm.words import split_words
from tests.llm import brute_force, corpora


@pytest.mark.parametrize("window, first_length", [(50, 16), (7, 1), (1, 16)])
def test_spans_cover_exactly_the_repeated_words(docs, texts, window, first_length):
    actual = dict(
        find_repeated_spans(docs, window, first_length, block_bytes=150_000).collect()
    )
    for doc_id, positions in brute_force.find_duplicate_positions(
        texts, window
    ).items():
        starts = sorted(pos for pos in positions if pos - 1 not in positions)
        ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
        assert actual.get(doc_id, []) == list(zip(starts, ends))


def test_deduplication_preserves_unique_texts_and_other_columns(docs, texts):
    deduped_texts = corpora.check_columns_and_collect_texts(cut_repeats(docs))
    assert deduped_texts.keys() == texts.keys()
    for doc_id, expected_words in brute_force.remove_duplicate_spans(texts).items():
        assert brute_force.words_of(deduped_texts[doc_id]) == expected_words
        if expected_words == brute_force.words_of(texts[doc_id]):
            assert deduped_texts[doc_id] == texts[doc_id]


def test_matches_windows_against_original_text_and_preserves_line_breaks(spark):
    rows = list(
        enumerate(["a b c", "x\ny a b c z\n", "b c z q", "x y z", "a\tb c", None], 1)
    )
    deduped_df = cut_repeats(
        corpora.create_documents_df(spark, rows), window=3, count_as="count"
    )
    assert sorted(deduped_df.select("doc_id", "text", "count").collect()) == [
        (1, "a b c", 0),
        (2, "x\ny z", 3),
        (3, "q", 3),
        (4, "x y z", 0),
        (5, "", 3),
        (6, None, 0),
    ]


def test_prefix_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    rng, pool_calls = random.Random(1), []
    rows = [
        (doc_id, " ".join(corpora.generate_words(rng, 200))) for doc_id in range(20)
    ]
    monkeypatch.setattr(
        substring_dedup,
        "pool",
        lambda *args, **kwargs: pool_calls.append(args) or pool(*args, **kwargs),
    )
    assert (
        find_repeated_spans(
            corpora.create_documents_df(spark, rows), first_length=4
        ).collect()
        == []
    )
    assert len(pool_calls) == 1


def test_totals_are_correct_with_multi_stage_shuffle(docs, rows):
    def count_words(block):
        hashes = split_words(block["text"].combine_chunks()).hashes()
        return PartialAggregate(
            hashes.values,
            np.ones(len(hashes.values), np.int64),
            lambda totals: {
                "text": block["text"],
                "totals": hashes.with_values(totals).to_list(),
            },
        )

    counts = Counter(
        word for _, text in rows for word in brute_force.words_of(text or "")
    )
    schema = "text string, totals array<long>"
    actual = pool(select_texts(docs), 7, count_words, schema, max_fan_out=2).collect()
    assert len(actual) == len(rows)
    for text, totals in actual:
        assert totals == [counts[word] for word in brute_force.words_of(text)]


def test_empty_input_returns_no_rows(no_docs):
    assert cut_repeats(no_docs).collect() == []


def test_spans_are_correct_with_multiple_blocks_per_task(docs, texts, monkeypatch):
    monkeypatch.setattr(pooling, "_MIN_TASKS_PER_CORE", 0)
    monkeypatch.setattr(pooling, "_MAX_BLOCKS_PER_TASK", 4)
    span_rows = find_repeated_spans(docs, block_bytes=30_000).collect()
    actual = {
        doc_id: {pos for span in spans for pos in range(*span)}
        for doc_id, spans in span_rows
    }
    assert actual == {
        doc_id: positions
        for doc_id, positions in brute_force.find_duplicate_positions(texts).items()
        if positions
    }


def test_window_is_duplicate_only_when_both_hashes_match():
    partial_agg = substring_dedup._find_first_occurrences(
        1, 3, pa.table({"doc_id": [9], "text": ["a b c"]})
    )
    assert len(set(partial_agg.keys)) == 2
    duplicate_counts = [
        len(partial_agg.finish(np.array(first_doc_ids))["doc_id"])
        for first_doc_ids in ([1, 9], [9, 1], [1, 1])
    ]
    assert duplicate_counts == [0, 0, 1]
