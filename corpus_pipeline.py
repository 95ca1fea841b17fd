"""Build packed training sequences from raw documents: filter, deduplicate three ways, and pack.

Each stage takes the session, the previous stage's output, and the table directory. All stages but
the last preserve the input schema. Edge cases follow the conventions in ``linkloom.llm``: rows with
a null id are dropped, duplicate ids count once, null text is treated as empty, extra columns pass
through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom import cli, scratch
from linkloom.llm.exact_dedup import drop_exact_duplicates
from linkloom.llm.jaccard_join import drop_near_duplicates
from linkloom.llm.packing import pack_documents, assemble_sequences
from linkloom.llm.quality import drop_low_quality
from linkloom.llm.queries import (
    PACKING_END_ID,
    WORD_TOKENIZER,
    read_table,
    training_labels,
)
from linkloom.llm.substring_dedup import cut_repeats
from linkloom.llm.tokenizing import resolve_tokenizer_path
from linkloom.sinks.outputs import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality ranker on the labels in ``sf_dir`` and drop documents below its threshold."""
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (75% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Updates ``n_chars``. Every document is retained, even if all of its words are removed.
    """
    return cut_repeats(docs, length_in="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 4,096-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.release(docs)
        docs = stage_output
    return docs


def prepare(spark: SparkSession, tables: str, output: str) -> None:
    """Run the pipeline on a directory of tables and write one row per training sequence."""
    write_table(assemble_sequences(run(spark, tables)), output)


if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=[prepare]))
