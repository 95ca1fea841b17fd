"""Tests for training the quality ranker on preferences and filtering at a target rejection rate."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.bradley_terry import Ranker
from linkloom.llm.quality import (
    PASS_SCORE,
    QualityModel,
    classify,
    drop_low_quality,
    train_on_preferences,
)
from linkloom.llm.quality_features import text_features
from tests.llm import corpora

LABELS_SCHEMA = "doc_id long, quality int"


def is_good(doc_id: int) -> int:
    return int(doc_id % 5 != 0)


@pytest.fixture(scope="module")
def mixed(spark):
    """Create a synthetic prose corpus in which every fifth document is low quality."""
    rng = random.Random(5)
    texts = [corpora.generate_prose(rng, rng.randint(2, 20)) for _ in range(500)]
    texts[::5] = [corpora.generate_low_quality_text(rng) for _ in texts[::5]]
    return corpora.create_documents_df(spark, list(enumerate(texts)))


def test_classifies_unseen_documents_correctly_despite_dirty_labels(
    spark, mixed, docs, rows
):
    labels = [(doc_id, is_good(doc_id)) for doc_id in range(250)]
    dirty_labels = [
        (None, 1),
        (300, None),
        (301, 0),
        (301, 1),
        (1, 1),
        (9999, 0),
        (302, 7),
    ]
    scores_df, model = classify(
        mixed,
        spark.createDataFrame(labels + dirty_labels, LABELS_SCHEMA),
        max_per_label=100,
    )
    actual = scores_df.collect()
    assert [row.predicted for row in sorted(actual)] == list(map(is_good, range(500)))
    assert sorted(model.score(mixed).collect()) == sorted(actual)

    edge_case_scores = model.score(docs).collect()
    assert len(edge_case_scores) == len(rows)
    for _, score, predicted in edge_case_scores:
        assert 0 <= score <= 1 and predicted == (score >= PASS_SCORE)
    empty_doc_ids = {
        doc_id for doc_id, text in corpora.deduplicate_by_id(rows).items() if not text
    }
    assert (
        len({row.score for row in edge_case_scores if row.doc_id in empty_doc_ids}) == 1
    )


def test_preference_model_rejects_requested_fraction(spark, mixed):
    pairs = [(n + 1, n) for n in range(0, 250, 5)] + [(None, 5), (1, 9999)]
    preferences_df = spark.createDataFrame(pairs, "winner long, loser long")
    scores = (
        train_on_preferences(mixed, preferences_df, reject_share=0.4)
        .score(mixed)
        .collect()
    )
    rejected_ids = {row.doc_id for row in scores if not row.predicted}
    assert len(rejected_ids) == pytest.approx(200, abs=2)
    assert rejected_ids >= set(range(0, 500, 5))


def test_uninformative_preferences_return_default_model(spark, mixed, no_docs):
    for corpus, pairs in (mixed, [(1, 1), (None, 2)]), (mixed, []), (no_docs, [(1, 2)]):
        preferences_df = spark.createDataFrame(pairs, "winner long, loser long")
        assert (
            train_on_preferences(corpus, preferences_df, reject_share=0.5)
            == QualityModel()
        )


def test_scores_match_reference_fit_and_quantile_threshold(spark, mixed):
    texts = [text for _, text in sorted(mixed.select("doc_id", "text").collect())]
    features = np.array([*text_features(pa.array(texts)).values()], np.float32).astype(
        float
    )
    pairs = [(n + 1, n) for n in range(0, 250, 5)] + [(1, 0)] * 3 + [(5, 6)]
    basis = [
        np.interp(column, knots, [0, 1])
        for column in features
        for knots in pairwise(
            np.unique(np.quantile(column[np.ravel(pairs)], np.linspace(0, 1, 7)))
        )
    ]
    differences = np.array([[ramp[a] - ramp[b] for ramp in basis] for a, b in pairs])
    weights, velocity = np.zeros((2, len(basis)))
    for _ in range(20_000):
        gradient = (
            1 / (1 + np.exp(differences @ weights)) @ differences / len(pairs)
            - 1e-4 * weights
        )
        weights += (velocity := 0.99 * velocity + 0.2 * gradient)
    strengths = weights @ basis
    preferences_df = spark.createDataFrame(pairs, "winner long, loser long")
    model = train_on_preferences(mixed, preferences_df, reject_share=0.2)
    _, scores, predicted = np.transpose(sorted(model.score(mixed).collect()))
    assert np.ptp(np.log(scores / (1 - scores)) - strengths) < 0.01
    assert predicted.tolist() == (strengths > np.quantile(strengths, 0.2)).tolist()


def test_features_match_hand_computed_values():
    features = text_features(pa.array(["GO GO on.\nGO GO on.\n\n42 é", ""]))
    expected = {
        "log_bytes": np.log(27),
        "upper_case": 8 / 26,
        "digits": 2 / 26,
        "line_breaks": 3 / 26,
        "beyond_ascii": 2 / 26,
        "word_length": 17 / 8,
        "plain_words": 5 / 8,
        "repeated_words": 4 / 8,
        "repeated_word_pairs": 2 / 7,
        "repeated_lines": 1 / 3,
        "stuttered_words": 2 / 8,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in features.values())


def test_ranker_recovers_true_strengths_from_noisy_preferences():
    rng = np.random.default_rng(6)
    left, right = rng.uniform(-1, 1, (2, 20_000, 3))

    def true_strength(features):
        return 2 * features[:, 0] - 3 * np.abs(features[:, 1])

    left_wins = (
        rng.logistic(size=len(left)) < true_strength(left) - true_strength(right)
    )[:, None]
    ranker = Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left), penalty=1e-6
    )
    assert np.std(ranker.strengths(left) - true_strength(left)) < 0.1


def test_keeps_all_documents_when_there_are_no_negative_labels(spark, docs, texts):
    labels_df = spark.createDataFrame([(doc_id, 1) for doc_id in texts], LABELS_SCHEMA)
    assert (
        corpora.check_columns_and_collect_texts(drop_low_quality(docs, labels_df))
        == texts
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    scores_df, _ = classify(no_docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert scores_df.collect() == []
