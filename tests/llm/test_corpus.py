"""Tests for which row is kept when deduplicating by document ID."""

import pytest

from linkloom.llm.corpus import deduplicate_by_doc_id

SCHEMA = "doc_id long, text string, `source.name` string, others map<string, int>"


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplication_is_independent_of_row_order(spark, direction):
    dropped_rows = [
        (1, "a", "web", None),
        (2, "same", "books", None),
        (3, None, "web", None),
        (4, "same", "web", {"views": 1}),
        (None, "no id", "web", None),
    ]
    expected_rows = [
        (1, "b", "books", None),
        (2, "same", "web", None),
        (3, "", "books", None),
        (4, "same", "web", {"views": 2}),
        (5, None, None, None),
    ]
    docs = spark.createDataFrame(
        [*dropped_rows, *expected_rows][::direction], SCHEMA
    ).coalesce(1)
    assert deduplicate_by_doc_id(docs).orderBy("doc_id").collect() == expected_rows
