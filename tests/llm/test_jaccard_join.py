"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from itertools import pairwise

import numpy as np
import pytest

from linkloom.llm import jaccard_join
from linkloom.llm.count_tree import CountTree, Points, count_vectors
from linkloom.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from linkloom.llm.linkage import find_component_roots
from linkloom.llm.ragged import RaggedArray
from tests.llm import brute_force, corpora


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(50, 3, block_bytes=60_000, tile_shingles=2048),
    ],
)
def test_groups_match_brute_force_regardless_of_tile_size(docs, texts, similarity):
    shingle_size = similarity.shingle_words
    groups = brute_force.components(texts, similarity.percent, shingle_size)
    assert sorted(find_near_duplicate_groups(docs, similarity).collect()) == [
        (doc_id, len(brute_force.shingles(text, shingle_size)), groups[doc_id])
        for doc_id, text in texts.items()
    ]


def test_class_pairs_cover_all_similar_document_pairs(docs, texts):
    classes_df, pairs_df = find_similar_pairs(
        docs, SimilarityConfig(tile_shingles=6000)
    )
    class_by_doc = {row.doc_id: row.class_id for row in classes_df.collect()}
    expected = set()
    for (left, right), (intersection, union) in brute_force.links(texts).items():
        assert (class_by_doc[left] == class_by_doc[right]) == (intersection == union)
        if intersection < union:
            expected.add(
                (
                    *sorted((class_by_doc[left], class_by_doc[right])),
                    intersection,
                    union,
                )
            )
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    _, pairs_df = find_similar_pairs(corpora.create_documents_df(spark, rows))
    assert pairs_df.collect() == [(1, 2, 3, 4)]


@pytest.fixture
def sizes(monkeypatch) -> list[int]:
    """Record the number of sets in each joined tile."""
    tile_sizes = []
    original_map_groups = jaccard_join.map_groups

    def spy_map_groups(tiles, key, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy(key).count().collect())
        return original_map_groups(tiles, key, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    return tile_sizes


def test_large_cluster_is_connected_in_small_tiles_without_all_pairs_join(spark, sizes):
    rng = random.Random(3)
    original = corpora.generate_words(rng, 120)
    rows = [
        (doc_id, " ".join(corpora.apply_random_edits(rng, original, 1)))
        for doc_id in range(1500)
    ]
    groups_df = find_near_duplicate_groups(
        corpora.create_documents_df(spark, rows),
        SimilarityConfig(tile_shingles=32 * 2048),
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert max(sizes) < 120 and sum(sizes) < 12 * len(rows)


def make_templated_corpus(count: int) -> tuple[list[str], dict[int, int]]:
    """Return pages that vary at every 16th word and rarely match, plus their brute-force groups."""
    randrange = random.Random(1).randrange
    pages = (
        (f"w{n}-{0 if n % 16 else randrange(12)}" for n in range(200))
        for _ in range(count)
    )
    texts, columns = list(map(" ".join, pages)), {}
    incidence = np.zeros((count, 1000), np.float32)
    for row, text in zip(incidence, texts):
        row[
            [
                columns.setdefault(shingle, len(columns))
                for shingle in brute_force.shingles(text)
            ]
        ] = 1
    edges = np.argwhere(
        np.triu(7 * (incidence @ incidence.T) >= 3 * 2 * 196, 1)
    ).tolist()
    return texts, brute_force.assign_component_ids(range(count), edges)


@pytest.mark.parametrize(
    ("count", "per_slice", "copies"), [(8000, 256, 16), (1500, 16, 64), (3000, 16, 48)]
)
def test_templated_pages_match_brute_force_with_bounded_replication(
    spark, sizes, count, per_slice, copies
):
    texts, expected = make_templated_corpus(count)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups_df = find_near_duplicate_groups(
        docs, SimilarityConfig(tile_shingles=per_slice * 2048)
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert len(set(expected.values())) < count and sum(sizes) < copies * count


def test_component_root_of_long_chain_is_smallest_id(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        sorted(edge) for chain in (range(300), shuffled_ids) for edge in pairwise(chain)
    ]
    roots_df = find_component_roots(spark.createDataFrame(edges, "src long, dst long"))
    expected = [(0, n) for n in range(1, 300)] + [(1000, n) for n in range(1001, 1100)]
    assert sorted(roots_df.collect()) == expected


def test_count_tree_returns_points_whose_overlap_bound_meets_threshold():
    rng = np.random.default_rng(1)
    clusters = rng.integers(0, 2**63, (20, 60), np.uint64)
    members = [
        rng.permutation(clusters[n % 20])[: rng.integers(45, 61)] for n in range(300)
    ]
    sets = RaggedArray.of_lengths(
        np.concatenate(members), [len(member) for member in members]
    )
    points = Points(count_vectors(sets), sets.lengths, np.full(len(sets), 1000))
    tree = CountTree(points)
    for probe in range(len(sets)):
        overlap_bounds = np.minimum(points.counts, points.counts[probe]).sum(axis=1)
        meets_threshold = 4 * overlap_bounds >= 3 * (
            sets.lengths + sets.lengths[probe] - overlap_bounds
        )
        candidates = tree.search(points.take(probe), 75)
        assert candidates.tolist() == np.flatnonzero(meets_threshold).tolist()
        assert set(candidates % 20) == {probe % 20}


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []
