"""Ridge regression computed from a single aggregation.

The sums of pairwise products (the Gram matrix) are sufficient statistics for a linear fit. Spark
computes them in one pass, and only that small system is solved on the driver. The matrices are
additive, so one pass grouped by fold yields every cross-validation model and the full-data model.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from linkloom.scratch import create_small_dataframe

MODEL_SCHEMA = "feature string, weight double"


@dataclass(frozen=True)
class LinearModel:
    """Weights keyed by feature name, plus an ``intercept``. An untrained model predicts 0."""

    weights: Mapping[str, float]

    @property
    def prediction(self) -> Column:
        """The prediction expression over columns named after the model's features."""
        coefficients = {
            name: weight for name, weight in self.weights.items() if name != "intercept"
        }
        intercept = lit(self.weights.get("intercept", 0.0))
        return sum(
            (weight * col(name) for name, weight in coefficients.items()), intercept
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one (``feature``, ``weight``) row per weight."""
        rows = [
            {"feature": name, "weight": weight} for name, weight in self.weights.items()
        ]
        return create_small_dataframe(spark, rows, MODEL_SCHEMA)

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> Self:
        """Load a model from a DataFrame produced by :meth:`to_table`."""
        return cls({row.feature: row.weight for row in weights_df.collect()})


def compute_moments(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    copies: str = "1",
    fold: str = "0",
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of the constant 1, the features and the target for each ``fold``.

    ``copies`` is the number of examples a row represents; the row's target is their mean.
    """
    terms = ["1D", *features, target]
    upper_indices = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({copies} * {terms[i]} * {terms[j]})"
        for i, j in np.transpose(upper_indices)
    )
    matrices = {}
    for row in (
        df.groupBy(expr(f"{fold} AS fold")).agg(expr(f"array({sums_sql})")).collect()
    ):
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = row[1]
        matrices[row.fold] = matrix
    return dict(sorted(matrices.items()))


def fit(
    moments: Iterable[np.ndarray], features: Sequence[str], penalty: float = 1.0
) -> LinearModel:
    """Minimise the squared error with an L2 ``penalty`` on all weights except the intercept."""
    matrices = list(moments)
    if not matrices:
        return LinearModel({})
    gram = sum(matrices)
    penalty_matrix = np.diag([0.0] + [penalty] * len(features))
    solution = np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])
    return LinearModel(
        dict(zip(["intercept", *features], solution.tolist(), strict=True))
    )
