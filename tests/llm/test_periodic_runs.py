"""Tests that periodic run detection matches a brute-force search over all periods."""

import random

import numpy as np
import pytest

from linkloom.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    detect_periodic_runs,
)
from linkloom.llm.ragged import RaggedArray
from linkloom.llm.range_successor import WaveletTree
from tests.llm import brute_force, corpora
from tests.support import get_physical_plan


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a three-word vocabulary; repeats may end mid-period."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[
        : rng.randint(len(unit), 6 * len(unit))
    ] + generate_nested_repeats(rng, 0)[1:]


def collect_runs(rows: list[list[int]], rule: RunRule = RunRule()) -> list[tuple]:
    words = RaggedArray.of_lengths(
        np.concatenate(rows).astype(np.int32), list(map(len, rows))
    )
    return list(map(tuple, find_runs(words, rule).T.tolist()))


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 3), RunRule(10, 4), RunRule(47, 9)]
)
def test_nested_runs_match_brute_force(rule):
    rng = random.Random(rule.min_words)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    rows = (
        [generate_nested_repeats(rng, rng.randint(0, 4)) for _ in range(300)]
        + fibonacci
        + [[]]
    )
    rows += [
        ([0] * n + [1]) * 4 + [0] * extra
        for n in range(1, 70, 3)
        for extra in (0, n + 5)
    ]
    thresholds = rule.min_words, rule.min_repeats
    expected = [
        (n, *run)
        for n, row in enumerate(rows)
        for run in brute_force.find_periodic_runs(row, *thresholds)
    ]
    assert expected and collect_runs(rows, rule) == expected


def test_detects_minimum_length_run_for_each_period_and_offset():
    rows, expected = [], []
    for period in range(1, 36):
        length = max(24, 3 * period)
        for offset in range(33):
            expected.append((len(rows), offset, length, period))
            words = [*range(100, 100 + offset), *(n % period for n in range(length))]
            rows += [words, words[:-1]]
    assert collect_runs(rows) == expected


def test_runs_do_not_cross_document_boundaries():
    assert collect_runs([[1] * 23, [1] * 23, [1, 2] * 12, [1, 2] * 11]) == [
        (2, 0, 24, 2)
    ]


def test_detects_long_runs_and_periods_without_truncation():
    rows = [
        [7] * 300_000,
        [*range(50_000)] * 3,
        [*range(50_000)] * 2 + [*range(49_999)],
    ]
    assert collect_runs(rows) == [(0, 0, 300_000, 1), (1, 0, 150_000, 50_000)]


def test_edge_case_rows_match_brute_force_without_shuffle(spark, rows):
    rng = random.Random(2)
    repetitive_texts = (
        " \n".join(["가", "a", "A"][n] for n in generate_nested_repeats(rng, 3))
        for _ in range(30)
    )
    input_rows = [*rows, *enumerate(repetitive_texts)]
    expected = []
    for doc_id, text in input_rows:
        words = brute_force.words_of(text or "")
        remaining_words = brute_force.remove_repeats(
            words, runs := brute_force.find_periodic_runs(words)
        )
        expected.append(
            (
                doc_id,
                len(words),
                runs,
                len(words) - len(remaining_words),
                remaining_words,
            )
        )
    result_df = detect_periodic_runs(corpora.create_documents_df(spark, input_rows))
    actual = [
        (
            doc_id,
            n_words,
            list(map(tuple, runs)),
            n_dropped,
            brute_force.words_of(collapsed),
        )
        for doc_id, n_words, runs, n_dropped, collapsed in result_df.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert "Exchange" not in get_physical_plan(result_df)


def test_collapse_runs_preserves_whitespace_nulls_and_other_columns(spark):
    # The repetitive text is synthetic.
    repetitive_text = " Title\n\n" + "buy  now\n" * 20 + "The end. "
    rows = [(1, repetitive_text), (2, None), (3, "a\tb "), (4, "x " * 24), (5, "")]
    collapsed_df = collapse_runs(corpora.create_documents_df(spark, rows).coalesce(1))
    expected = {1: " Title\n\nbuy  now\nThe end. ", 2: "", 3: "a\tb ", 4: "x ", 5: ""}
    assert corpora.check_columns_and_collect_texts(collapsed_df) == expected
    assert [row.doc_id for row in collapsed_df.collect() if row.text is None] == [2]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        detect_periodic_runs(no_docs).collect()
        == collapse_runs(no_docs).collect()
        == []
    )


def test_range_successors_match_sorted_slice():
    rng = np.random.default_rng(4)
    values = rng.permutation(256)[:192]
    ranges = np.sort(rng.integers(0, 193, (2, 500)), axis=0)
    bounds = rng.integers(0, 300, 500)
    actual = np.transpose(WaveletTree(values, 256).successors(ranges, bounds, 2))
    for (start, end), bound, successors in zip(ranges.T, bounds, actual):
        assert (
            list(successors)
            == [*sorted(n for n in values[start:end] if n >= bound), 256, 256][:2]
        )
