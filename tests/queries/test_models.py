"""Invariant and model quality tests for queries without exact expected results."""

from collections import Counter
from statistics import fmean, pvariance

import numpy as np
import pytest

from linkloom.queries import learning
from tests.support import collect_rows


def test_reranker_explains_relevance_variance_on_held_out_queries(spark, sample):
    pairs = [
        row[3:]
        for row in collect_rows(learning.learned_reranking(spark, sample("sf0.01")))
    ]
    mse = fmean((grade - predicted) ** 2 for grade, predicted in pairs)
    assert mse <= 0.7 * pvariance([grade for grade, _ in pairs])


def test_category_classifier_halves_majority_class_baseline_errors(spark, sample):
    predictions_df = learning.predict_categories(spark, sample("sf0.01"))
    pairs = collect_rows(
        predictions_df.select("actual", "predicted").dropna(subset="actual")
    )
    baseline_errors = len(pairs) - max(Counter(actual for actual, _ in pairs).values())
    assert (
        sum(actual != predicted for actual, predicted in pairs) <= baseline_errors / 2
    )
