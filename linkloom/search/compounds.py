"""Frequency-based splitting of compound words into any number of parts.

A split is scored by the mean log frequency of its parts, and the unsplit word is also a candidate
(Koehn and Knight, 2003). Joining all substrings to the vocabulary gives each word a lattice of
candidate parts. The best split is found by a path search, without enumerating all splits.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat_ws,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from linkloom.functions.arrays import let_sql
from linkloom.operators.joins import skew_safe_join
from linkloom.scratch import materialize
from linkloom.workers import ship_package

HANGUL_WORD_PATTERN = r"[가-힣]+"

# Scores are compared at this precision so that summation order does not affect the result.
_DECIMALS = 9

# Tolerance that exceeds the floating-point error of a mean of logarithms.
_EPSILON = 1e-13

# A candidate part: its start offset, stop offset and log frequency.
Arc = tuple[int, int, float]


def build_compound_dictionary(
    documents: DataFrame, word_pattern: str = HANGUL_WORD_PATTERN
) -> DataFrame:
    """Return ``occurrences``, ``parts`` and ``n_parts`` per ``word`` in titles and descriptions."""
    text = concat_ws(" ", "title", "description")
    tokens = documents.select(explode(regexp_extract_all(text, lit(word_pattern), 0)))
    words = materialize(tokens.groupBy("col").count().toDF("term", "frequency"))
    word_splits = words.join(
        find_best_splits(words.select("term"), words), "term", "left"
    )
    return word_splits.selectExpr(
        "term AS word",
        "frequency AS occurrences",
        "nvl(array_join(parts, ' '), term) AS parts",
        "nvl(array_size(parts), 1) AS n_parts",
    )


def find_best_splits(terms: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``term`` and ``parts`` for the distinct ``terms`` whose best split has several parts.

    ``words`` holds each ``term`` and its ``frequency``; out-of-vocabulary terms are split whenever
    possible. Ties go to the split with fewer parts, then to the one with the longer part at the
    first difference. Only the lattices are sent to the Python UDF, and only those with a part that
    is more frequent than the whole term.
    """
    lengths = words.selectExpr("collect_set(length(term))").first()[0]
    # Key terms by their hash to avoid copying a very long term for each of its parts.
    keyed_terms = terms.selectExpr(
        "term", "unhex(md5(term)) AS key", "length(term) AS size"
    )
    substrings_sql = _substrings_sql("sequence(0, size - length)", "length")
    candidates = (
        keyed_terms.withColumn("length", explode(lit(lengths).cast("array<int>")))
        .where("length <= size")
        .selectExpr(
            "key", "size", "length", f"posexplode({substrings_sql}) AS (start, term)"
        )
    )
    lattices = (
        skew_safe_join(candidates, words, "term")
        .groupBy("key", "size")
        .agg(
            expr(
                "collect_list(struct(start, start + length AS stop, ln(frequency) AS value)) arcs"
            ),
            expr("max(frequency) > max(if(length = size, frequency, 0)) AS may_gain"),
        )
    )
    ship_package(terms.sparkSession)
    # Mark the UDF nondeterministic so that Catalyst does not re-evaluate it in the filter below.
    split_points = arrow_udf(
        _find_best_split_points_batch, "array<int>"
    ).asNondeterministic()("size", "arcs")
    paths = (
        lattices.where("may_gain")
        .select("key", split_points.alias("cuts"))
        .where("size(cuts) > 2")
    )
    parts_sql = _substrings_sql("slice(cuts, 1, size(cuts) - 1)", "cuts[i + 1] - start")
    return keyed_terms.join(paths, "key").selectExpr("term", f"{parts_sql} AS parts")


def find_best_split_points(size: int, arcs: list[Arc]) -> list[int]:
    """Return the offsets on the best lattice path from 0 to ``size``, or ``[]`` if none exists."""
    arcs = sorted(arcs, reverse=True)
    mean, (scores, n_parts) = 0.0, _compute_best_suffix_scores(size, arcs, 0.0)
    if not n_parts[0]:
        return []
    # Dinkelbach's method: maximizing sum(log_freq - mean) improves the mean until it is optimal.
    while (gain := scores[0] / n_parts[0]) > _EPSILON:
        mean += gain
        scores, n_parts = _compute_best_suffix_scores(size, arcs, mean)
    tie_threshold = min(round(mean, _DECIMALS) - 0.5 * 10**-_DECIMALS, mean - _EPSILON)
    # Best suffix score per offset and part count, relative to the lowest mean that still ties.
    scores_by_count = [{} for _ in range(size)] + [{0: 0.0}]
    choices = [[] for _ in range(size)]
    for start, stop, log_freq in arcs:
        if log_freq - mean + scores[stop] >= scores[start] - size * 10**-_DECIMALS:
            choices[start].append((stop, log_freq - tie_threshold))
            for count, score in scores_by_count[stop].items():
                best_score = scores_by_count[start].get(count + 1, -math.inf)
                scores_by_count[start][count + 1] = max(
                    best_score, score + log_freq - tie_threshold
                )
    split_points, total = [0], 0.0
    for remaining in reversed(
        range(min(count for count, score in scores_by_count[0].items() if score >= 0))
    ):
        stop, gain = max(
            choices[split_points[-1]],
            key=lambda choice: min(
                0,
                total
                + choice[1]
                + scores_by_count[choice[0]].get(remaining, -math.inf),
            ),
        )
        split_points.append(stop)
        total += gain
    return split_points


def _substrings_sql(starts: str, length: str) -> str:
    """Build SQL for substrings of ``term``, using fixed-width UTF-32 to avoid scanning for offsets."""
    substring_sql = f"decode(substring(wide, 4 * start + 1, 4 * ({length})), 'UTF-32')"
    return let_sql(
        f"transform({starts}, (start, i) -> {substring_sql})",
        wide="encode(term, 'UTF-32')",
    )


def _compute_best_suffix_scores(
    size: int, arcs: list[Arc], mean: float
) -> tuple[list[float], list[int]]:
    """Return each suffix's maximum sum of ``log_freq - mean`` and the part count that achieves it."""
    scores = [-math.inf] * size + [0.0]
    n_parts = [0] * (size + 1)
    for start, stop, log_freq in arcs:
        if (total := log_freq - mean + scores[stop]) > scores[start]:
            scores[start], n_parts[start] = total, n_parts[stop] + 1
    return scores, n_parts


def _find_best_split_points_batch(sizes: pa.Array, lattices: pa.Array) -> pa.Array:
    arcs = zip(*(column.to_numpy().tolist() for column in lattices.flatten().flatten()))
    shapes = zip(sizes.to_pylist(), lattices.value_lengths().to_pylist())
    split_points = [
        find_best_split_points(size, [next(arcs) for _ in range(count)])
        for size, count in shapes
    ]
    return pa.array(split_points, pa.list_(pa.int32()))
