"""Tests for queries with exact expected results."""

import pytest
from linkloom.queries.catalog import QUERIES
from tests.queries import wikis
from tests.support import collect_rows


def test_search_corpus_matches_hand_computed_results(spark, tmp_path):
    corpus_df = QUERIES["search_corpus"](
        spark, wikis.write_wiki(tmp_path, wikis.SEVEN_PAGES)
    )
    assert sorted(collect_rows(corpus_df)) == [
        (1, "Alpha", "Alpha ", pytest.approx(1.165750, abs=1e-6), 8, 7, 10),
        (2, "퀵 정렬", "정렬 방법", pytest.approx(0.550014, abs=1e-6), 5, 5, 0),
        (3, "Gamma & Co", "Gamma", pytest.approx(0.958253, abs=1e-6), 5, 0, 2),
        (4, "Sink", "End.", 0.0, 4, 1, 1),
        (6, "Orphan", "Alone.", 0.15, 6, 0, 0),
    ]
