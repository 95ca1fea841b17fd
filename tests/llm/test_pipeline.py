"""Tests that each corpus pipeline stage correctly processes the previous stage's output."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm import brute_force, corpora
from tests.llm.packed import assert_packed


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input rows of each stage during a pipeline run."""
    captured_inputs = []

    def wrap_stage(stage):
        def wrapper(spark, docs, data_dir):
            captured_inputs.append(docs.collect())
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, wrap_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured_inputs


def write_tables(spark, data_dir, doc_rows, label_rows):
    docs = corpora.create_documents_df(spark, doc_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_each_stage_matches_brute_force_on_its_input(
    spark, rows, texts, word_ids, out, stage_inputs
):
    # The low-quality documents are synthetic.
    low_quality_rows = [
        (doc_id, corpora.generate_low_quality_text(random.Random(doc_id)))
        for doc_id in range(6000, 6080)
    ]
    label_rows = [(doc_id, 1) for doc_id in texts] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows
    ]
    write_tables(spark, out, rows + low_quality_rows, label_rows)
    packed = corpus_pipeline.run(spark, out).collect()

    for input_rows in stage_inputs[1:]:
        assert len({row.doc_id for row in input_rows}) == len(input_rows)
        for row in input_rows:
            assert list(row.asDict()) == [
                "text",
                "doc_id",
                *corpora.CONFLICTING_COLUMNS,
                "n_chars",
            ]
            assert row.n_chars == (None if row.text is None else len(row.text))
    _, filtered, exact_deduped, near_deduped, span_deduped = (
        corpora.deduplicate_by_id((row.doc_id, row.text) for row in input_rows)
        for input_rows in stage_inputs
    )
    assert (
        len(filtered.keys() - texts.keys()) <= 2
        and len(texts.keys() - filtered.keys()) <= 5
    )
    last_id_by_text = {text: doc_id for doc_id, text in filtered.items()}
    assert exact_deduped == {doc_id: text for text, doc_id in last_id_by_text.items()}
    assert near_deduped == {
        root_id: exact_deduped[root_id]
        for root_id in brute_force.components(exact_deduped).values()
    }
    remaining_words = {
        doc_id: brute_force.words_of(text) for doc_id, text in span_deduped.items()
    }
    assert remaining_words == brute_force.remove_duplicate_spans(near_deduped)
    assert (
        len(filtered) > len(exact_deduped) > len(near_deduped)
        and span_deduped != near_deduped
    )
    assert_packed(
        packed, {doc_id: [*word_ids(text), 1] for doc_id, text in span_deduped.items()}
    )


def test_empty_corpus_returns_no_sequences(spark, out):
    write_tables(spark, out, [], [])
    assert corpus_pipeline.run(spark, out).collect() == []
