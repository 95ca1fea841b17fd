"""Tests for graph algorithms on difficult inputs: long paths, hubs and planted communities."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest

from linkloom.graph import (
    cocitation,
    communities,
    components,
    distances,
    embeddings,
    messaging,
)
from linkloom.graph.pagerank import pagerank
from linkloom.operators import sketches
from linkloom.sources import schemas
from tests import brute_force
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows


def create_graph_dfs(spark, edges, extra_pages=()):
    page_ids = sorted(
        {*extra_pages, *(endpoint for edge in edges for endpoint in edge)}
    )
    pages_df = create_df(spark, [(page_id,) for page_id in page_ids], "page_id bigint")
    return pages_df, create_df(spark, edges, schemas.EDGES)


def random_edges(
    seed: int, num_pages: int, num_edges: int, start_id: int = 0
) -> list[tuple]:
    randrange = random.Random(seed).randrange
    return [
        (start_id + randrange(num_pages), start_id + randrange(num_pages))
        for _ in range(num_edges)
    ]


def make_planted_communities() -> list[tuple]:
    """Return edges for three dense communities (IDs from 0, 100 and 200) that link to hub page 500."""
    edges = [
        edge
        for start_id in (0, 100, 200)
        for edge in random_edges(start_id, 20, 300, start_id)
    ]
    return edges + [(src, 500) for src, _ in edges] + [(5, 105), (110, 210)]


def related_by_brute_force(edges: list[tuple], k: int) -> list[tuple]:
    in_neighbors = brute_force.build_adjacency_sets(
        [(dst, src) for src, dst in edges if src != dst]
    )
    candidates_by_page = {page: [] for page in in_neighbors}
    for a, b in permutations(in_neighbors, 2):
        if overlap := len(in_neighbors[a] & in_neighbors[b]):
            candidates_by_page[a].append(
                (-overlap / len(in_neighbors[a] | in_neighbors[b]), b, overlap)
            )
    return [
        (page, rank, related_id, overlap, -neg_jaccard)
        for page, candidates in candidates_by_page.items()
        for rank, (neg_jaccard, related_id, overlap) in enumerate(
            sorted(candidates)[:k], 1
        )
    ]


def test_connected_components_on_long_chain_and_many_small_components(spark):
    edges = list(pairwise(range(1000, 4000))) + random_edges(1, 300, 150) + [(-1, -1)]
    components_df = components.connected_components(
        *create_graph_dfs(spark, edges, [5000])
    )
    assert_same_rows(components_df, brute_force.connected_components([5000], edges))


def test_strongly_connected_components_on_long_cycle_with_tail_and_sparse_graph(spark):
    cycle_and_tail = list(pairwise(range(1000, 1240))) + [(1200, 1000), (1239, 1239)]
    edges = cycle_and_tail + random_edges(2, 80, 120)
    components_df = components.strongly_connected_components(
        *create_graph_dfs(spark, edges, [5000])
    )
    assert_same_rows(components_df, brute_force.strong_components([5000], edges))


def test_click_depth_has_no_limit(spark):
    edges = list(pairwise(range(36))) + [(20, 3), (2, 4), (0, 0), (99, 0)]
    pages_df, edges_df = create_graph_dfs(spark, edges)
    depths = dict(
        collect_rows(
            distances.compute_click_depth(
                pages_df, edges_df, pages_df.where("page_id = 0")
            )
        )
    )
    assert depths == {
        99: None,
        **brute_force.shortest_distances(brute_force.build_adjacency_sets(edges), 0),
    }


@pytest.mark.parametrize("block", [3, 12])
def test_related_articles_are_exact_without_expanding_hubs_into_pairs(spark, block):
    sample = random.Random(3).sample
    hub_edges = [
        (-size, target)
        for size in range(10, 151, 20)
        for target in sample(range(150), size)
    ]
    edges = random_edges(3, 100, 600) + hub_edges
    related_df = cocitation.find_related_articles(
        create_df(spark, edges, schemas.EDGES), k=3, block=block
    )
    assert_same_rows(related_df, related_by_brute_force(edges, 3))


@pytest.mark.parametrize("max_hubs", [1, cocitation.MAX_HUBS])
def test_related_articles_are_exact_with_many_overlapping_hubs(
    spark, monkeypatch, max_hubs
):
    monkeypatch.setattr(cocitation, "MAX_HUBS", max_hubs)
    rng = random.Random(4)
    topics = [range(start_id, start_id + 120) for start_id in range(0, 400, 80)] + [
        range(700)
    ]
    adjacency_lists = [
        rng.sample(rng.choice(topics), rng.randint(17, 90)) for _ in range(200)
    ]
    edges = [
        (-1 - n, dst) for n, targets in enumerate(adjacency_lists) for dst in targets
    ]
    edges += random_edges(4, 700, 1500)
    related_df = cocitation.find_related_articles(
        create_df(spark, edges, schemas.EDGES), k=3, block=16
    )
    assert_same_rows(related_df, related_by_brute_force(edges, 3))


def test_hub_linking_to_all_articles_avoids_pair_explosion(spark):
    hub_edges_df = spark.range(200_000).selectExpr("-1L AS src", "id AS dst")
    related_counts_df = (
        cocitation.find_related_articles(hub_edges_df, k=1)
        .groupBy("related_id")
        .count()
    )
    assert_same_rows(related_counts_df, [(0, 199_999), (1, 1)])


def test_edges_from_skewed_source_are_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(messaging, "MIN_EDGES_PER_TASK", 10)
    monkeypatch.setattr(messaging, "MAX_EDGES_PER_TASK", 750)
    edges = (
        random_edges(4, 500, 4000)
        + [(7, 8)] * 1500
        + [(7, page) for page in range(500)]
    )
    edges_df = create_df(spark, edges, schemas.EDGES)
    with messaging.Graph(edges_df) as graph:
        messages_df = graph.send(graph.senders())
        partition_sizes = collect_rows(
            messages_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    assert (
        max(size for _, size in partition_sizes) < 1.6 * len(edges) / graph.partitions
    )
    assert_same_rows(
        pagerank(edges_df, steps=3), brute_force.pagerank(edges, 3).items()
    )


def test_messages_to_skewed_destination_are_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(messaging, "MIN_EDGES_PER_TASK", 10)
    monkeypatch.setattr(messaging, "MAX_EDGES_PER_TASK", 500)
    edges = random_edges(4, 2000, 4000) + [(page, 7) for page in range(2000)]
    with messaging.Graph(create_df(spark, edges, schemas.EDGES)) as graph:
        pages_df = graph.senders(messaging.Direction.BOTH)
        messages_df = graph.send(pages_df.select("page_id"), messaging.Direction.BOTH)
        partition_ids_df = graph.receive(messages_df, pages_df, "sender").selectExpr(
            "spark_partition_id() AS task"
        )
        partition_sizes = [
            size for _, size in collect_rows(partition_ids_df.groupBy("task").count())
        ]
    assert (
        sum(partition_sizes) == 2 * len(edges)
        and max(partition_sizes) < 1.6 * sum(partition_sizes) / graph.partitions
    )


def test_each_iteration_shuffles_only_messages(spark):
    with messaging.Graph(
        create_df(spark, random_edges(5, 50, 200), schemas.EDGES)
    ) as graph:
        state_df = graph.senders()
        for _ in range(3):
            state_df = graph.send(state_df).groupBy("page_id").count()
        assert get_physical_plan(state_df).count("ENSURE_REQUIREMENTS") == 3


def test_detects_planted_communities_despite_shared_hub(spark):
    communities_df = communities.detect_communities(
        *create_graph_dfs(spark, make_planted_communities(), [999])
    ).where("page_id <> 500")
    expected = [
        (start_id + n, start_id) for start_id in (0, 100, 200) for n in range(20)
    ]
    assert_same_rows(communities_df.drop("community_size"), [*expected, (999, 999)])


def test_communities_converge_to_local_modularity_optimum(spark):
    edges = random_edges(6, 150, 400) + list(pairwise(range(200, 260)))
    labels = {
        row[0]: row[1]
        for row in collect_rows(
            communities.detect_communities(*create_graph_dfs(spark, edges))
        )
    }
    adjacency = brute_force.build_adjacency_sets(
        [e for a, b in edges if a != b for e in ((a, b), (b, a))]
    )
    volumes = Counter(labels[page] for page in adjacency for _ in adjacency[page])
    for page, neighbors in adjacency.items():
        link_counts, degree_share = (
            Counter(labels[neighbor] for neighbor in neighbors),
            len(neighbors) / volumes.total(),
        )
        current_gain = link_counts[labels[page]] - degree_share * (
            volumes[labels[page]] - len(neighbors)
        )
        assert all(
            n - degree_share * volumes[candidate] <= current_gain + 1e-6
            for candidate, n in link_counts.items()
        )


def test_nearest_embedding_is_in_same_planted_community(spark):
    embeddings_df = embeddings.compute_link_embeddings(
        *create_graph_dfs(spark, make_planted_communities())
    ).where("page_id <> 500")
    page_ids, vectors = map(np.array, zip(*collect_rows(embeddings_df), strict=True))
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    assert (page_ids[nearest] // 100 == page_ids // 100).all()


def test_estimates_ignore_duplicates_and_row_order(spark):
    pages_df = spark.range(3000).toDF("page_id")
    edges_df = spark.range(0, 6000, 1, 1).selectExpr(
        "id div 1500 AS src", "id * 7 % 3000 AS dst"
    )
    duplicated_df = (
        edges_df.union(edges_df)
        .union(pages_df.selectExpr("*", "*"))
        .repartition(3)
        .sort("dst")
    )

    def estimate_linkers(df):
        links_df = df.where("src <> dst").selectExpr(
            "dst from_id", "string(src) title", "0 ns"
        )
        return sketches.estimate_distinct_linkers(links_df)

    assert_same_rows(estimate_linkers(duplicated_df), estimate_linkers(edges_df))
    assert_same_rows(
        *(distances.estimate_reach(pages_df, df) for df in (duplicated_df, edges_df))
    )
