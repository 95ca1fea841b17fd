"""Tests for exact deduplication and its extendible hash index."""

import hashlib
from collections import Counter

import pytest

from linkloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_indexed_duplicates,
)
from linkloom.llm.hash_directory import Bucket, Directory
from tests.llm.corpora import create_documents_df, check_columns_and_collect_texts


def expected_dedup_rows(texts):
    counts = Counter(texts.values())
    last_ids = {text: doc_id for doc_id, text in texts.items()}
    return [
        (doc_id, last_ids[text], counts[text], doc_id == last_ids[text])
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize("key_bits", [63, 5])
def test_groups_match_brute_force_despite_key_collisions(
    spark, docs, texts, out, key_bits
):
    result_df = find_exact_duplicates(
        docs, out, bucket_bytes=2500 * 63 // key_bits, key_bits=key_bits
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts.values()]
    assert sorted(result_df.collect()) == [
        (*row, sha) for row, sha in zip(expected_dedup_rows(texts), digests)
    ]

    entries = (
        spark.read.parquet(f"{out}/buckets")
        .selectExpr("*", "_metadata.file_name")
        .collect()
    )
    bucket_by_slot = dict(
        spark.read.parquet(f"{out}/directory").select("slot", "bucket").collect()
    )
    assert (
        len(entries)
        == len({(row.key, row.link) for row in entries})
        == len(set(texts.values()))
    )
    assert any(row.link for row in entries) == (key_bits == 5)
    assert len(bucket_by_slot) > 2
    assert all(
        row.bucket == bucket_by_slot[row.key * len(bucket_by_slot) >> 63]
        for row in entries
    )
    bucket_files = {(row.bucket, row.file_name) for row in entries}
    assert (
        len(bucket_files)
        == len(dict(bucket_files))
        == len({name for _, name in bucket_files})
    )


def test_directory_doubles_only_when_splitting_a_bucket_at_global_depth():
    balanced = Directory().split({Bucket(0, 0)})
    unbalanced = balanced.split({Bucket(1, 1)})
    assert unbalanced.slots == (Bucket(1, 0), Bucket(1, 0), Bucket(2, 2), Bucket(2, 3))
    assert unbalanced.split({Bucket(1, 0)}).slots == tuple(
        Bucket(2, prefix) for prefix in range(4)
    )


def test_only_buckets_over_capacity_are_split(spark):
    loads_df = spark.range(8).selectExpr("shiftleft(id, 58) AS key", "10L AS load")
    buckets = Directory.fitted(loads_df, total=80, capacity=40).buckets
    assert buckets == [Bucket(3, 0), Bucket(3, 1), Bucket(2, 1), Bucket(1, 1)]


def test_keeps_last_duplicate_and_preserves_columns(docs, texts):
    expected = {
        doc_id: texts[doc_id]
        for doc_id, _, _, is_kept in expected_dedup_rows(texts)
        if is_kept
    }
    assert check_columns_and_collect_texts(drop_exact_duplicates(docs)) == expected


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_new_batch_is_checked_against_persisted_index(spark, docs, texts, out):
    indexed = {
        texts[row.doc_id]: row[1:3]
        for row in find_exact_duplicates(docs, out, 2000, 6).collect()
    }
    new_batch = [
        *enumerate([*indexed, *(f"{text}." for text in indexed)]),
        (None, None),
    ]
    actual = find_indexed_duplicates(
        create_documents_df(spark, new_batch), out, key_bits=6
    ).collect()
    expected = [
        (doc_id, *indexed[text or ""])
        for doc_id, text in new_batch
        if (text or "") in indexed
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
