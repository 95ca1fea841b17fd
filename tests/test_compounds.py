"""Tests that compound splitting matches brute-force segmentation on synthetic words."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from linkloom.search import compounds
from linkloom.sources import schemas
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows


def split(word: str, frequencies: dict[str, int]) -> list[str]:
    arcs = [
        (start, start + len(part), math.log(frequency))
        for part, frequency in frequencies.items()
        for start in range(len(word))
        if word.startswith(part, start)
    ]
    return [
        word[start:stop]
        for start, stop in pairwise(compounds.find_best_split_points(len(word), arcs))
    ]


@pytest.mark.parametrize(
    "counts", [(1, 2, 4, 8), (3, 3, 7), (99_999, 100_000, 100_001, 1)]
)
def test_best_split_matches_brute_force(counts):
    rng = random.Random(1)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    for _ in range(1500):
        frequencies = Counter({generate_word(3): rng.choice(counts) for _ in range(25)})
        compound = generate_word(9)
        assert split(compound, frequencies) == brute_force.find_best_segmentation(
            compound, frequencies
        )


def test_ties_at_nine_decimals_prefer_fewer_parts_then_longer_first_part():
    assert split("ab", {"a": 2, "b": 8, "ab": 4}) == ["ab"]
    near_tie_frequencies = {"ab": 99_999, "c": 100_001, "a": 100_000, "bc": 100_000}
    assert split("abc", near_tie_frequencies) == ["ab", "c"]


def test_finds_split_when_score_is_on_rounding_boundary():
    for boundary in (1 + (n + 0.5) * 1e-9 for n in range(500)):
        assert compounds.find_best_split_points(
            2, [(0, 1, boundary - 0.25), (1, 2, boundary + 0.25)]
        ) == [0, 1, 2]


def test_dictionary_handles_short_numerous_and_repeated_parts(spark):
    long_compound = "책손" * 5000
    texts = [
        ("책가방", "책 손 가방, " * 3),
        ("손", f"손책가방x가방가방 가방끈 {long_compound}"),
        ("", ""),
    ]
    rows = [(page_id, *text, 1.0, 1.0, 1.0, 1.0) for page_id, text in enumerate(texts)]
    expected = [
        *[("책", 3, "책", 1), ("손", 4, "손", 1), ("가방", 3, "가방", 1)],
        *[("책가방", 1, "책 가방", 2), ("손책가방", 1, "손 책 가방", 3)],
        *[("가방가방", 1, "가방 가방", 2), ("가방끈", 1, "가방끈", 1)],
        (long_compound, 1, " ".join(long_compound), 10_000),
    ]
    assert_same_rows(
        compounds.build_compound_dictionary(create_df(spark, rows, schemas.DOCUMENTS)),
        expected,
    )


def test_splits_out_of_vocabulary_term_into_known_words_in_any_script(spark):
    vocab_df = create_df(
        spark, [("é", 1), ("𠀀", 1), ("가a", 1)], "term string, frequency bigint"
    )
    terms_df = create_df(spark, [("𠀀é가a",), ("éx",)], "term string")
    assert collect_rows(compounds.find_best_splits(terms_df, vocab_df)) == [
        ("𠀀é가a", ["𠀀", "é", "가a"])
    ]
