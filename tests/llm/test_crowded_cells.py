"""Tests that splitting skewed cells prunes candidate pairs without losing any similar pair."""

import random
from collections import defaultdict

import numpy as np
import pytest

from linkloom.llm.crowded_cells import split_skewed_cells

MEMBERS_PER_SLICE = 8


def make_templated_shingle_sets(count: int) -> list[set[int]]:
    """Generate sets from a shared template and ten fields of 1-10 shingles, omitting about 2%."""
    rng, shingle_sets = random.Random(5), []
    for _ in range(count):
        values = {
            field: 10_000 * field + 100 * rng.randrange(9) for field in range(1, 11)
        }
        field_shingles = [
            value + n for field, value in values.items() for n in range(field)
        ]
        shingle_sets.append(
            {
                shingle
                for shingle in (*range(40), *field_shingles)
                if rng.random() > 0.02
            }
        )
    return shingle_sets


def split_and_collect_cells(
    spark, shingle_sets: list[set[int]], percent: int, label: str = "doc_id"
) -> list[dict]:
    """Put all sets in one cell, split it, and return a {doc_id: reach} dict per resulting cell."""
    rows = [
        (n, len(shingles), np.array(list(shingles), np.uint64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, shared binary"
    )
    members_df = shingles_df.selectExpr(
        "7L AS cell",
        "doc_id",
        f"{label} AS label",
        "n_shingles",
        "1000L AS reach",
        "1L AS weight",
    )
    cells = defaultdict(dict)
    for row in split_skewed_cells(
        members_df, shingles_df.drop("n_shingles"), percent, MEMBERS_PER_SLICE
    ).collect():
        cells[row.cell][row.doc_id] = row.reach
    return list(cells.values())


@pytest.mark.parametrize("percent", [65, 75])
def test_every_similar_pair_remains_a_candidate_in_some_cell(spark, percent):
    shingle_sets = make_templated_shingle_sets(2000)
    cells = split_and_collect_cells(spark, shingle_sets, percent)
    similar_pairs = [
        (i, j)
        for i in range(len(shingle_sets))
        for j in range(i)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    assert len(similar_pairs) > 10
    for i, j in similar_pairs:
        size_limits = ((cell.get(i, 0), cell.get(j, 0)) for cell in cells)
        assert any(
            limit_i >= len(shingle_sets[j]) and limit_j >= len(shingle_sets[i])
            for limit_i, limit_j in size_limits
        )
    assert sum(len(cell) ** 2 for cell in cells) < len(shingle_sets) ** 2 / 2


def test_cell_of_identical_sets_is_not_split(spark):
    assert split_and_collect_cells(spark, [set(range(20))] * 100, 75) == [
        dict.fromkeys(range(100), 1000)
    ]


def test_cell_dominated_by_one_group_is_not_split(spark):
    [cell] = split_and_collect_cells(
        spark, make_templated_shingle_sets(300), 75, label="least(doc_id, 10L)"
    )
    assert len(cell) == 300
