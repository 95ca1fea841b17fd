"""Tests for normalized title match keys. The titles are synthetic and deliberately misspelt."""

import re
import unicodedata

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from linkloom.operators import lost_titles
from tests import brute_force
from tests.support import create_df, collect_rows

SIMPLE_TITLES = ["", " A__b ", "퀵_정렬", "100% Éa+b", "İЙ", "%zz"]
EDGE_CASE_TITLES = [
    "%EA%B0%80%5f%20X",
    "%FF%41 %41",
    "%2541",
    "É _",
    "가",
    "ΟΔΟΣ",
    "😀",
]


def collect_loose_titles(spark, titles, unescape: bool) -> list[str]:
    titles_df = create_df(
        spark, [(title,) for title in titles], "title string"
    ).coalesce(1)
    return [
        match_key
        for (match_key,) in collect_rows(
            titles_df.select(lost_titles.title_match_key(unescape))
        )
    ]


@pytest.mark.parametrize("unescape", [False, True])
def test_title_match_keys_agree_with_brute_force(spark, unescape):
    expected = [
        brute_force.loose_title(title, unescape)
        for title in SIMPLE_TITLES + EDGE_CASE_TITLES
    ]
    assert (
        collect_loose_titles(spark, SIMPLE_TITLES + EDGE_CASE_TITLES, unescape)
        == expected
    )


def test_simple_titles_bypass_python_udf(spark, monkeypatch):
    marker_udf = arrow_udf(
        lambda titles: pc.if_else(titles.is_valid(), "seen", titles), "string"
    )
    monkeypatch.setattr(F, "arrow_udf", lambda *_: marker_udf)
    reached_udf = [
        match_key == "seen"
        for match_key in collect_loose_titles(
            spark, SIMPLE_TITLES + EDGE_CASE_TITLES, unescape=True
        )
    ]
    assert reached_udf == [False] * len(SIMPLE_TITLES) + [True] * len(EDGE_CASE_TITLES)


def test_jvm_fast_path_characters_are_nfc_stable_and_non_combining():
    all_chars = "".join(map(chr, range(0x110000)))
    stable_chars = re.sub(lost_titles._MAY_COMPOSE, "", all_chars)
    composing_chars = {
        part for char in all_chars for part in unicodedata.normalize("NFD", char)[1:]
    }
    assert unicodedata.is_normalized("NFC", stable_chars) and not any(
        map(unicodedata.combining, stable_chars)
    )
    assert composing_chars.isdisjoint(stable_chars)
