"""K-fold cross-validation helpers for out-of-fold prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FOLDS = 5


def assign_fold(id_column: str) -> Column:
    """Return a ``fold`` column: the id modulo ``FOLDS``, always non-negative."""
    return expr(f"int(pmod({id_column}, {FOLDS})) AS fold")


def replicate_to_training_folds(df: DataFrame) -> DataFrame:
    """Replicate each row to every ``fold`` except its own, once per model that trains on it."""
    return df.withColumn(
        "fold", expr(f"explode(array_remove(sequence(0, {FOLDS - 1}), fold))")
    )
