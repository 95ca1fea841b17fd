"""Tests for graph shuffle volume when there are too many tasks to rely on map-side combining."""

import random

import pytest

from linkloom.graph import cocitation, communities, distances, embeddings, messaging
from tests.support import assert_same_rows, collect_rows, count_shuffled_rows
from tests.test_graph import create_graph_dfs, related_by_brute_force


@pytest.fixture
def topics():
    """Return edges for twelve dense 25-page topics, with some cross-links and a hub all pages link to."""
    rng = random.Random(8)
    edges = [
        (src, src - src % 25 + n)
        for src in range(300)
        for n in rng.sample(range(25), 20)
    ]
    edges += [(src, rng.randrange(300)) for src in range(0, 300, 5)]
    return edges + [(src, 2**40) for src in range(300)] + [(2**40, 7)]


def simulate_large_graph(monkeypatch, max_edges_per_task: int) -> None:
    monkeypatch.setattr(messaging, "MIN_EDGES_PER_TASK", 1100)
    monkeypatch.setattr(messaging, "MAX_EDGES_PER_TASK", max_edges_per_task)


def record_shuffle_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Spy on ``func_name`` and return a list that collects each input DataFrame's shuffled row count."""
    counts, original = [], getattr(module, func_name)

    def spy(df, **aggregates):
        counts.append(count_shuffled_rows(df))
        return original(df, **aggregates)

    monkeypatch.setattr(module, func_name, spy)
    return counts


def test_reach_sends_each_sketch_once_per_partition_with_same_results(
    spark, monkeypatch, topics
):
    graph_dfs = create_graph_dfs(spark, topics, [999])
    baseline = collect_rows(distances.estimate_reach(*graph_dfs))
    simulate_large_graph(monkeypatch, 30_000)
    assert_same_rows(distances.estimate_reach(*graph_dfs), baseline)
    monkeypatch.setattr(messaging, "MIN_EDGES_PER_TASK", 5000)
    shuffle_counts = record_shuffle_counts(monkeypatch, distances, "materialize")
    assert_same_rows(distances.estimate_reach(*graph_dfs), baseline)
    assert 0 < sum(shuffle_counts) < len(topics) / 2


def test_embeddings_send_each_vector_once_per_partition_with_same_results(
    spark, monkeypatch, topics
):
    graph_dfs = create_graph_dfs(spark, topics, [999])
    baseline = collect_rows(
        embeddings.compute_link_embeddings(*graph_dfs, dimensions=8)
    )
    simulate_large_graph(monkeypatch, 4000)
    assert_same_rows(
        embeddings.compute_link_embeddings(*graph_dfs, dimensions=8), baseline
    )
    monkeypatch.setattr(messaging, "MIN_EDGES_PER_TASK", 5000)
    shuffle_counts = record_shuffle_counts(monkeypatch, embeddings, "measure")
    assert_same_rows(
        embeddings.compute_link_embeddings(*graph_dfs, dimensions=8), baseline
    )
    assert 0 < sum(shuffle_counts) < len(topics) / 2


def test_related_articles_shuffle_adjacency_lists_instead_of_pairs(spark):
    sample = random.Random(9).sample
    edges = [(-1 - src, dst) for src in range(100) for dst in sample(range(500), 60)]
    related_df = cocitation.find_related_articles(create_graph_dfs(spark, edges)[1])
    assert 0 < count_shuffled_rows(related_df) < 4 * len(edges)
    assert_same_rows(related_df, related_by_brute_force(edges, 5))


def test_related_articles_are_exact_for_high_in_degree_pages(
    spark, monkeypatch, topics
):
    monkeypatch.setattr(cocitation, "MAX_LINKERS_AT_HOME", 20)
    monkeypatch.setattr(cocitation, "MAX_HUBS", 2)
    sample = random.Random(9).sample
    edges = topics + [
        (-n, dst) for n in range(30, 90, 10) for dst in sample(range(400), n)
    ]
    related_df = cocitation.find_related_articles(
        create_graph_dfs(spark, edges)[1], k=3, block=24
    )
    assert_same_rows(related_df, related_by_brute_force(edges, 3))


def test_late_iterations_skip_converged_pages_without_changing_communities(
    spark, monkeypatch, topics
):
    graph_dfs = create_graph_dfs(
        spark, topics + [(400, 3), (400, 30), (401, 400), (402, 401), (402, 60)]
    )
    baseline = collect_rows(communities.detect_communities(*graph_dfs))
    message_counts = []
    original_send = messaging.Graph.send

    def spy_send(*args):
        messages_df = original_send(*args)
        message_counts.append(messages_df.count())
        return messages_df

    monkeypatch.setattr(messaging.Graph, "send", spy_send)
    monkeypatch.setattr(communities, "_MIN_MESSAGES_SAVED", -(10**9), raising=False)
    assert_same_rows(communities.detect_communities(*graph_dfs), baseline)
    assert message_counts[-1] < len(topics) / 5
