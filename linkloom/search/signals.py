"""Blending, quantiles and correlations of the four query-independent ranking signals."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
)

from linkloom.operators.joins import skew_safe_join
from linkloom.operators.ordering import add_running_total
from linkloom.scratch import materialize, measure

SIGNALS = ("score", "pageview", "editcount", "descriptionsize")
EQUAL_WEIGHTS = dict.fromkeys(SIGNALS, 0.25)


def blend_signals(
    documents: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Normalize each signal to [0, 1] and add the weighted sum as ``blended``.

    Each signal is scaled to ``ln(1 + x)`` divided by the maximum of that value, so the front page's
    views do not dominate. The documents are materialized and the maxima are computed in the same
    pass, so the result is cheap to reuse.
    """
    materialized, maxima = measure(
        documents, **{name: f"max(log1p({name}))" for name in SIGNALS}
    )
    scaled = {
        name: log1p(name) / maximum if maximum else lit(0.0)
        for name, maximum in maxima.items()
    }
    blended = sum((weight * col(name) for name, weight in weights.items()), lit(0.0))
    return materialized.withColumns(scaled).withColumn("blended", blended)


def estimate_quantiles(
    documents: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an ``estimate`` per ``signal_name`` and ``pct``; rank error is about ``1 / accuracy``."""
    probabilities = [percent / 100 for percent in percents]
    sketches = [
        percentile_approx(name, probabilities, accuracy).alias(name) for name in SIGNALS
    ]
    per_signal = documents.agg(*sketches).unpivot(
        [], list(SIGNALS), "signal_name", "estimates"
    )
    estimates_by_percent = map_from_arrays(lit(list(percents)), "estimates")
    return per_signal.select(
        "signal_name", explode(estimates_by_percent).alias("pct", "estimate")
    )


def compute_correlations(documents: DataFrame) -> DataFrame:
    """Compute Spearman's ``correlation`` for each pair of signals, or null if either is constant.

    Ranks come from a running count over the distinct values, so the many documents tied at zero
    collapse to one row and no single task sorts an entire signal.
    """
    values = materialize(documents.unpivot("page_id", list(SIGNALS), "signal", "value"))
    value_counts = (
        values.groupBy("signal", "value").count().repartitionByRange("signal", "value")
    )
    partitioned_counts = materialize(
        value_counts.selectExpr("*", "spark_partition_id() AS part")
    )
    # The count is not reset between signals; a constant rank offset does not affect correlation.
    ranks = add_running_total(
        partitioned_counts, "part", "signal, value", "count"
    ).selectExpr("signal", "value", "running_total - (count - 1) / 2 AS position")
    page_ranks = (
        skew_safe_join(values, ranks, ["signal", "value"])
        .groupBy("page_id")
        .agg(
            *[
                expr(f"max(position) FILTER (WHERE signal = '{name}') AS {name}")
                for name in SIGNALS
            ]
        )
    )
    correlations = array(
        [_correlation(a, b) for a, b in combinations(sorted(SIGNALS), 2)]
    )
    return page_ranks.agg(correlations.alias("pairs")).select(inline("pairs"))


def _correlation(a: str, b: str) -> Column:
    """Build the correlation struct for two columns. Avoids ``corr``, which fails on constants."""
    both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
    pearson = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return expr(f"""struct('{a}' AS signal_a, '{b}' AS signal_b,
                             if({both_vary}, {pearson}, NULL) AS correlation,
                             count(*) AS n_documents)""")
