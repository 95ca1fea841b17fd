"""Score document quality from pairwise preferences and filter the corpus at a quantile threshold.

A Bradley-Terry model learns the strength of a text from pairs in which one document is preferred to
another. This gives a ranking but no threshold. The threshold is a quantile of all document
strengths, which rejects either a given fraction or the fraction that best matches the labels.

Scores depend only on the text. Null and empty texts are scored like any other, identical texts get
identical scores, and every row is scored regardless of its id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from linkloom.llm.bradley_terry import Ranker
from linkloom.llm.corpus import deduplicate_by_doc_id, exclude_documents
from linkloom.llm.quality_features import text_features
from linkloom.llm.ragged import RaggedArray, running_sum
from linkloom.llm.tasks import Columns, map_batches, map_texts
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize, measure, release

# Minimum passing score, assigned to a document exactly at the strength threshold.
PASS_SCORE = 0.7

_PAIRS_PER_DOCUMENT = 8
_STRENGTH_BINS = 8192


@dataclass(frozen=True)
class QualityModel:
    """A ranker and its strength threshold (``bar``). With no ranker, all get ``PASS_SCORE``."""

    ranker: Ranker | None = None
    bar: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if the document passes)."""
        return _predict_scores(_extract_features(docs), self)


def train_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = 40_000,
) -> QualityModel:
    """Train on ``winner``/``loser`` id pairs, calibrating to reject ``reject_share`` of ``docs``.

    Training uses at most ``max_pairs`` pairs, sampled by hash. Each is one comparison: duplicates
    count every time, and reversed pairs offset each other. Self-pairs and pairs with a null or
    unknown id are ignored; if no pairs remain, every document passes.
    """
    features = materialize(_extract_features(docs))
    pairs = preferences.select("winner", "loser").where("winner <> loser")
    for side in ("winner", "loser"):
        pairs = skew_safe_join(pairs, features.toDF(side, f"{side}_features"), side)
    rows = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).collect()
    model = QualityModel()
    if rows:
        ranker = Ranker.fit(
            _to_matrix(rows, "winner_features"), _to_matrix(rows, "loser_features")
        )
        distribution = _StrengthDistribution.of(
            features.withColumn("label", lit(None).cast("int")), ranker
        )
        model = QualityModel(ranker, distribution.quantile(reject_share))
    release(features)
    return model


def classify(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = 5_000,
) -> tuple[DataFrame, QualityModel]:
    """Train on ``labels`` and return the scores of all ``docs`` along with the model.

    ``labels`` has ``doc_id`` and ``quality``. Documents labeled 1 are preferred to those labeled 0;
    null and conflicting labels are ignored. Training uses at most ``max_per_label`` documents per
    class, sampled by hash and each paired with a few from the other class. The threshold is based
    on all documents and, unless ``reject_share`` is given, on all labels. If either class is
    missing, every document passes.
    """
    labels_by_doc = labels.where("quality IN (0, 1)").groupBy("doc_id")
    resolved_labels = labels_by_doc.agg(
        expr("if(min(quality) = max(quality), int(min(quality)), NULL) AS label")
    )
    labeled = skew_safe_join(_extract_features(docs), resolved_labels, "doc_id", "left")
    features, label_counts = measure(
        labeled, good="count_if(label = 1)", bad="count_if(label = 0)"
    )
    model = QualityModel()
    if label_counts["good"] and label_counts["bad"]:
        positives = _sample_features(
            features.where("label = 1"), label_counts["good"], max_per_label
        )
        negatives = _sample_features(
            features.where("label = 0"), label_counts["bad"], max_per_label
        )
        ranker = Ranker.fit(*_build_preference_pairs(positives, negatives))
        distribution = _StrengthDistribution.of(features, ranker)
        fraction = (
            distribution.best_reject_share() if reject_share is None else reject_share
        )
        model = QualityModel(ranker, distribution.quantile(fraction))
    scores = materialize(_predict_scores(features, model))
    release(features)
    return scores, model


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Deduplicate by id, drop null ids, and return rows that pass :func:`classify` unchanged."""
    unique_docs = deduplicate_by_doc_id(docs)
    scores, _ = classify(unique_docs, labels, reject_share)
    return exclude_documents(unique_docs, scores.where("predicted = 0"))


@dataclass(frozen=True)
class _StrengthDistribution:
    """Candidate thresholds in ascending order, with the document and label counts below each."""

    bars: np.ndarray
    below: np.ndarray
    good_below: np.ndarray
    bad_below: np.ndarray

    @classmethod
    def of(cls, features: DataFrame, ranker: Ranker) -> Self:
        """Build a fixed-size strength histogram, with thresholds midway between non-empty bins."""
        bin_width = 2 * (ranker.bound or 1.0) / _STRENGTH_BINS
        binned = _predict_strengths(features, ranker, "label").groupBy(
            floor(col("strength") / bin_width)
        )
        count_exprs = map(
            expr, ("count(*)", "count_if(label = 1)", "count_if(label = 0)")
        )
        bins, *counts = np.array(sorted(binned.agg(*count_exprs).collect())).T
        edges = np.concatenate(
            [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
        )
        return cls(edges * bin_width, *map(running_sum, counts))

    def quantile(self, fraction: float) -> float:
        """Return the threshold that comes closest to rejecting ``fraction`` of the documents."""
        if not 0 <= fraction <= 1:
            raise ValueError("the share to reject must be from 0 to 1")
        return float(self.bars[np.abs(self.below - fraction * self.below[-1]).argmin()])

    def best_reject_share(self) -> float:
        """Return the reject fraction with the fewest errors; ties take the central threshold."""
        errors = self.good_below - self.bad_below
        best = np.flatnonzero(errors == errors.min())
        midpoint = (self.bars[best[0]] + self.bars[best[-1]]) / 2
        return (
            self.below[best[np.abs(self.bars[best] - midpoint).argmin()]]
            / self.below[-1]
        )


def _extract_features(docs: DataFrame) -> DataFrame:
    def featurize(texts: pa.Array) -> Columns:
        matrix = np.column_stack(list(text_features(texts).values())).astype(np.float32)
        bounds = np.arange(len(matrix) + 1) * matrix.shape[1]
        return {"features": RaggedArray(matrix.ravel(), bounds).to_binary()}

    return map_texts(docs, featurize, "features binary")


def _to_matrix(rows: list[Row], column: str) -> np.ndarray:
    return np.array(
        [np.frombuffer(row[column], np.float32) for row in rows], np.float64
    )


def _sample_features(features: DataFrame, n_rows: int, limit: int) -> np.ndarray:
    """Return the features of the ``limit`` rows, out of ``n_rows``, with the lowest id hashes.

    Rows are prefiltered by hash; otherwise every task would send ``limit`` rows.
    """
    unit_hash = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    candidates = features.where(unit_hash <= (2 * limit + 100) / n_rows)
    return _to_matrix(
        candidates.orderBy(unit_hash, "features").limit(limit).collect(), "features"
    )


def _build_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each majority-class document with a few minority-class ones, sampled about evenly."""
    indices = np.arange(_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)))
    return (
        positives[indices % len(positives)],
        negatives[np.random.default_rng(0).permutation(indices) % len(negatives)],
    )


def _predict_strengths(
    features: DataFrame, ranker: Ranker, passthrough_col: str
) -> DataFrame:
    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            values = RaggedArray.from_binary(batch["features"], np.float32).values
            strengths = ranker.strengths(values.reshape(len(batch), -1))
            yield {passthrough_col: batch[passthrough_col], "strength": strengths}

    schema = f"{passthrough_col} long, strength double"
    return map_batches(
        features.select(passthrough_col, "features"), predict_batches, schema
    )


def _predict_scores(features: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document as its win probability against a reference strength.

    The reference is chosen so that a document at the threshold scores ``PASS_SCORE``.
    """
    if model.ranker is None:
        scored = features.select("doc_id", lit(PASS_SCORE).alias("score"))
    else:
        reference_strength = model.bar - math.log(PASS_SCORE / (1 - PASS_SCORE))
        score = (1 / (1 + exp(reference_strength - col("strength")))).alias("score")
        scored = _predict_strengths(features, model.ranker, "doc_id").select(
            "doc_id", score
        )
    return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))
