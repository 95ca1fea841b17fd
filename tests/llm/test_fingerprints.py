"""Tests for bottom-k fingerprint estimates and for merging fingerprints across document parts."""

import random

import pytest
from pyspark.sql.functions import col, lit

from linkloom.llm.fingerprints import BottomKSketcher, from_hex, to_hex
from linkloom.llm.succession import with_next_text
from tests.llm import brute_force, corpora

SKETCH = BottomKSketcher()


def shingles(text):
    return brute_force.shingles((text or "").lower())


def resemblance(left: set, right: set):
    """Return the expected Jaccard similarity, with a tight tolerance if each set fits in a sketch."""
    tolerance = 1e-12 if max(len(left), len(right)) < SKETCH.size else 0.15
    return pytest.approx(
        len(left & right) / len(left | right) if left | right else 1, abs=tolerance
    )


def test_every_row_gets_a_fingerprint_and_shingle_count_estimate(docs, rows):
    fingerprints_df = SKETCH.compare_versions(docs, "text", [])
    hex_round_trip = from_hex(to_hex(col("text_fingerprint")))
    actual = fingerprints_df.select(
        "text", "text_fingerprint", "text_shingles", hex_round_trip
    ).collect()
    assert len(actual) == SKETCH.of_documents(docs).count() == len(rows)
    seen = {}
    for text, fingerprint, estimate, decoded in actual:
        exact_count = len(shingles(text))
        assert fingerprint == decoded == sorted(set(fingerprint))
        assert fingerprint == seen.setdefault(frozenset(shingles(text)), fingerprint)
        assert estimate == pytest.approx(
            exact_count, rel=0 if exact_count < SKETCH.size else 0.3
        )


@pytest.mark.parametrize("n_words, error", [(60, 1e-12), (4000, 0.15)])
def test_resemblance_and_containment_are_within_tolerance(spark, n_words, error):
    rng = random.Random(n_words)
    pairs = [(None, ""), ("", "a"), ("a", None)]
    for overlap_tenths in range(11):
        left = corpora.generate_words(rng, n_words)
        right = left[: n_words * overlap_tenths // 10] + corpora.generate_words(
            rng, rng.randrange(n_words)
        )
        pairs.append((" ".join(left), " ".join(right)))
    versions_df = spark.createDataFrame(pairs, "one string, other string")
    for row in SKETCH.compare_versions(versions_df, "one", ["other"]).collect():
        left = shingles(row.one)
        right = shingles(row.other)
        resemblance = len(left & right) / len(left | right) if left | right else 1
        containment = len(left & right) / len(left) if left else 1
        assert row.other_resemblance == pytest.approx(resemblance, abs=error)
        assert row.other_containment == pytest.approx(containment, abs=error)


def test_each_document_is_compared_with_the_next(docs, texts):
    actual = sorted(
        SKETCH.compare_with_next(docs).select("doc_id", "next_resemblance").collect()
    )
    shingle_sets = list(map(shingles, texts.values()))
    assert [doc_id for doc_id, _ in actual] == list(texts)
    for (_, estimate), left, right in zip(
        actual, shingle_sets, shingle_sets[1:] + shingle_sets[:1]
    ):
        assert estimate == resemblance(left, right)


@pytest.mark.parametrize("n_rows", [0, 1, 2, None])
def test_next_text_is_found_across_range_boundaries(spark, rows, n_rows):
    texts = corpora.deduplicate_by_id(rows[:n_rows])
    input_df = corpora.create_documents_df(spark, list(texts.items())).select(
        "doc_id", "text"
    )
    result_df = with_next_text(input_df, range_bytes=50_000).select(
        "doc_id", "next_text"
    )
    ordered_texts = list(texts.values())
    assert sorted(result_df.collect()) == list(
        zip(texts, ordered_texts[1:] + ordered_texts[:1])
    )


def test_merged_part_fingerprints_match_full_document_fingerprint(spark, texts):
    rng, parts = random.Random(2), []
    for doc_id, text in texts.items():
        words = brute_force.words_of(text)
        offsets = [0, *sorted(rng.choices(range(len(words) + 1), k=6)), len(words)]
        parts += [
            (doc_id, n, " ".join(words[offsets[n] : offsets[n + 1]]) or None)
            for n in range(7)
        ]
    duplicate_parts = parts[::3] + [(doc_id, n, None) for doc_id, n, _ in parts[::5]]
    parts_df = spark.createDataFrame(
        parts + duplicate_parts, "doc_id long, part int, text string"
    )
    merged_df = SKETCH.of_parts(
        parts_df.selectExpr("*", "1 AS words", "2 AS head", "3 AS fingerprint")
    )
    expected_df = SKETCH.of_documents(
        corpora.create_documents_df(spark, list(texts.items()))
    )
    assert dict(merged_df.collect()) == dict(
        expected_df.select("doc_id", "fingerprint").collect()
    )


def test_merged_fingerprints_estimate_distinct_shingles_per_source(docs, rows):
    fingerprints_df = SKETCH.of_documents(docs).withColumn(
        "source", lit(None).cast("string")
    )
    merged_df = SKETCH.merge_by(fingerprints_df, "source")
    [(estimate,)] = merged_df.select(
        SKETCH.distinct_shingles(col("fingerprint"))
    ).collect()
    assert estimate == pytest.approx(
        len(set().union(*(shingles(text) for _, text in rows))), 0.3
    )


def test_empty_input_returns_no_rows(no_docs):
    assert SKETCH.of_documents(no_docs).collect() == []
    assert SKETCH.of_parts(no_docs).collect() == []
