"""Tests that SimHash groups match a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest

from linkloom.llm import simhash
from linkloom.llm.gray_index import GrayIndex, gray_rank
from linkloom.llm.simhash import (
    SimHash,
    find_simhash_groups,
    find_simhash_pairs,
    compute_simhashes,
)
from tests.llm import brute_force, corpora


def collect_unsigned_hashes(df) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in df.collect()
    ]


def expected_groups(texts, settings: SimHash) -> list[tuple]:
    hash_params = settings.shingle_words, settings.seed
    hashes = {
        doc_id: brute_force.simhash(text, *hash_params)
        for doc_id, text in texts.items()
    }
    pairs = brute_force.close_pairs(hashes, settings.distance)
    groups = brute_force.assign_component_ids(hashes, pairs)
    return [
        (doc_id, fingerprint, groups[doc_id]) for doc_id, fingerprint in hashes.items()
    ]


def test_fingerprints_full_text_of_every_row(docs, rows):
    expected = [(doc_id, brute_force.simhash(text or "")) for doc_id, text in rows]
    assert sorted(collect_unsigned_hashes(compute_simhashes(docs)), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    "settings", [SimHash(), SimHash(7, 2, seed=1), SimHash(0, shard_size=4)]
)
def test_groups_match_brute_force(docs, texts, settings):
    assert sorted(
        collect_unsigned_hashes(find_simhash_groups(docs, settings))
    ) == expected_groups(texts, settings)


def test_large_cluster_is_split_into_bounded_shards_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = corpora.generate_words(rng, 90)
    texts = {
        n: " ".join(corpora.apply_random_edits(rng, original, 1)) for n in range(900)
    }
    texts |= {n: " ".join(corpora.generate_words(rng, 9)) for n in range(900, 1200)}
    shard_sizes = []
    original_map_groups = simhash.map_groups

    def map_groups_spy(members_df, key, *args):
        shard_sizes.extend(
            size for _, size in members_df.groupBy(key).count().collect()
        )
        return original_map_groups(members_df, key, *args)

    monkeypatch.setattr(simhash, "map_groups", map_groups_spy)
    classes_df, pairs_df = find_simhash_pairs(
        corpora.create_documents_df(spark, texts.items()), SimHash(shard_size=100)
    )
    representatives = {
        doc_id: fingerprint
        for doc_id, fingerprint, class_id in collect_unsigned_hashes(classes_df)
        if doc_id == class_id
    }
    assert set(representatives.values()) == set(
        map(brute_force.simhash, texts.values())
    )
    expected_pairs = brute_force.close_pairs(representatives)
    assert sorted(pairs_df.collect()) == [
        (*pair, distance) for pair, distance in expected_pairs.items()
    ]
    assert len(expected_pairs) > 500 and max(shard_sizes) <= 100
    assert 4 * len(representatives) < sum(shard_sizes) < 10 * len(representatives)


def test_deduplication_keeps_first_row_of_each_group_unchanged(docs, texts):
    expected = {
        group_id: texts[group_id]
        for _, _, group_id in expected_groups(texts, SimHash())
    }
    assert (
        corpora.check_columns_and_collect_texts(simhash.drop_simhash_duplicates(docs))
        == expected
    )


def test_null_and_blank_texts_share_zero_fingerprint(spark):
    groups_df = find_simhash_groups(
        corpora.create_documents_df(spark, [(3, None), (4, ""), (5, " \n")])
    )
    assert sorted(groups_df.collect()) == [(3, 0, 3), (4, 0, 3), (5, 0, 3)]


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_simhash_duplicates(no_docs).collect() == []
    assert [df.collect() for df in find_simhash_pairs(no_docs)] == [[], []]


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 700])
def test_index_finds_each_pair_within_hamming_distance_once(size):
    rng = random.Random(size)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(size // 100))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(size)
    )
    codes = [rng.choice(centres) ^ mask for mask in flip_masks]
    batches = GrayIndex(np.array(codes, np.uint64)).close_pairs(3)
    actual = [
        ((min(a, b), max(a, b)), distance)
        for batch in batches
        for a, b, distance in zip(*batch)
    ]
    assert sorted(actual) == sorted(
        brute_force.close_pairs(dict(enumerate(codes))).items()
    )


def test_index_prunes_most_comparisons_for_random_fingerprints():
    index = GrayIndex(np.random.default_rng(1).integers(0, 2**64, 16_384, np.uint64))
    assert not any(len(left_indices) for left_indices, _, _ in index.close_pairs(3))
    assert index.visits < 0.05 * 16_384**2 / 2
