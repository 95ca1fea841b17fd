"""Tests that page features are deduplicated by title without sorting the page texts."""

import pytest
from pyspark.errors import PySparkException

from linkloom.operators.features import build_page_features
from linkloom.session import settings
from linkloom.sources import schemas
from tests.support import assert_same_rows, create_df, get_physical_plan

TEXT_ROWS = [
    (1, "A_b", "loses"),
    (2, "A b", "wins"),
    (3, "C", "c"),
    (4, None, "x"),
    (5, None, "y"),
]
EXPECTED_FEATURES = [
    (2, "A b", "wins", 7, 0),
    (3, "C", "c", 0, 2),
    (5, None, "y", 0, 0),
]


def compute_features(spark, text_rows, schema=schemas.TEXTS):
    views_df = create_df(
        spark, [("A_b", 3), ("A b", 4), ("Unknown", 9)], schemas.VIEW_TOTALS
    )
    edits_df = create_df(spark, [("C", 2)], schemas.EDIT_COUNTS)
    return build_page_features(create_df(spark, text_rows, schema), views_df, edits_df)


@pytest.mark.parametrize(
    ("threshold", "join"), [("1m", "BroadcastHash"), ("-1", "ShuffledHash")]
)
def test_deduplicates_titles_without_sort_for_both_join_strategies(
    spark, threshold, join
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        features_df = compute_features(spark, TEXT_ROWS)
        assert_same_rows(features_df, EXPECTED_FEATURES)
        assert join in get_physical_plan(
            features_df
        ) and "Sort" not in get_physical_plan(features_df)


def test_duplicate_canonical_page_keeps_minimum_row_per_title(spark):
    duplicate_rows = [
        (2, "A_b", "a"),
        (2, "A b", "wins"),
        (2, "A b", "worse"),
        (3, "Renamed", "c"),
    ]
    assert_same_rows(
        compute_features(spark, duplicate_rows + TEXT_ROWS),
        [*EXPECTED_FEATURES, (3, "Renamed", "c", 0, 0)],
    )


def test_wikitext_input_avoids_sort_and_raises_on_duplicate_canonical_page(spark):
    pages = [(page_id, title, f"[[x|{text}]]") for page_id, title, text in TEXT_ROWS]
    schema = "page_id bigint, title string, wikitext string"
    features_df = compute_features(spark, pages, schema)
    assert_same_rows(features_df, EXPECTED_FEATURES)
    assert "Sort" not in get_physical_plan(features_df)
    with pytest.raises(PySparkException, match="repeats page 2"):
        compute_features(spark, pages + pages[:2], schema).collect()


def test_aggregates_titles_views_and_edits_without_extra_join(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = compute_features(
            spark, TEXT_ROWS, "page_id bigint, title string, wikitext string"
        )
        plan = get_physical_plan(features_df)
        assert_same_rows(features_df, EXPECTED_FEATURES)
    assert plan.count("Join") == 1 and "Sort" not in plan


def test_null_counts_become_zero_and_unmatched_counts_stay_null(spark):
    views_df = create_df(
        spark, [("A b", None), (None, 5), ("", 6)], schemas.VIEW_TOTALS
    )
    edits_df = create_df(spark, [("C", None), ("C", 2), (None, 1)], schemas.EDIT_COUNTS)
    texts_df = create_df(spark, [*TEXT_ROWS, (6, "", "z")], schemas.TEXTS)
    counts_df = build_page_features(texts_df, views_df, edits_df, fill=None).drop(
        "title", "description"
    )
    assert_same_rows(
        counts_df, [(2, 0, None), (3, None, 2), (5, None, None), (6, None, None)]
    )
