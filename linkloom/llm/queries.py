"""Predefined queries over ``documents``, ``labels``, ``conversations`` and ``benchmark`` tables.

Each query applies one operator to a full table and summarizes large outputs as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_replace, trim

from linkloom import scratch
from linkloom.llm import byte_bpe, lexical_search, quality
from linkloom.llm.chats import format_chats
from linkloom.llm.corpus import WHITE_SPACE, select_texts
from linkloom.llm.exact_dedup import find_exact_duplicates
from linkloom.llm.jaccard_join import find_near_duplicate_groups
from linkloom.llm.packing import pack_documents
from linkloom.llm.simhash import find_simhash_groups
from linkloom.llm.substring_dedup import cut_repeats
from linkloom.llm.token_counts import count_tokens
from linkloom.llm.token_store import write_token_store
from linkloom.llm.tokenizing import resolve_tokenizer_path
from linkloom.sources.files import repartition_if_needed

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"

STORE_END_ID = 2
PACKING_END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return expr("crc32(string(doc_id)) % 4 = 2")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, folder, "labels").where(~is_held_out())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    return count_tokens(
        _read_repartitioned_documents(spark, folder),
        resolve_tokenizer_path(SCORED_PIECES),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarize each document."""
    docs = read_table(spark, folder, "documents")
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    stored = write_token_store(
        docs, scratch.new_path(spark), tokenizer, STORE_END_ID
    ).documents()
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and their decoded bytes."""
    docs = _read_repartitioned_documents(spark, folder)
    return byte_bpe.encode(
        docs, resolve_tokenizer_path(BYTE_RANKS), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer one."""
    return format_chats(read_table(spark, folder, "conversations"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 4,096 tokens."""
    docs = _read_repartitioned_documents(spark, folder)
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    return pack_documents(docs, tokenizer, PACKING_END_ID, with_ids=False)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, return the last document with identical text and the group size."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings and return per-document word counts and a digest of the kept words."""
    deduped = cut_repeats(
        select_texts(read_table(spark, folder, "documents")), count_as="n_removed"
    )
    # Skip single spaces: they account for most separators and are already normalized.
    whitespace_regex = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    normalized = deduped.withColumn(
        "text", trim(regexp_replace("text", whitespace_regex, " "))
    )
    n_kept = (
        "octet_length(text) - octet_length(replace(text, ' ')) + if(text = '', 0, 1)"
    )
    return normalized.selectExpr(
        "doc_id",
        f"n_removed + {n_kept} AS n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and label, training without the holdout labels."""
    scores, _ = quality.classify(
        _read_repartitioned_documents(spark, folder), training_labels(spark, folder)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and connected component at Hamming distance <= 3."""
    return find_simhash_groups(_read_repartitioned_documents(spark, folder)).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    queries = read_table(spark, folder, "benchmark").selectExpr(
        "item_id AS query_id", "text"
    )
    hits = lexical_search.search(_read_repartitioned_documents(spark, folder), queries)
    return hits.withColumnRenamed("query_id", "item_id")


def _read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, folder, "documents"), f"{folder}/documents.parquet"
    )
