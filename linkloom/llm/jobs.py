"""Job entry points that read a Parquet table, apply an operator and write the result."""

from pyspark.sql import SparkSession

from linkloom.llm import (
    byte_bpe,
    chats,
    lexical_search,
    packing,
    periodic_runs,
    quality,
    substring_dedup,
    token_counts,
)
from linkloom.llm.exact_dedup import drop_exact_duplicates
from linkloom.llm.fingerprints import BottomKSketcher
from linkloom.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from linkloom.llm.simhash import SimHash, drop_simhash_duplicates
from linkloom.llm.token_store import write_token_store
from linkloom.sinks.outputs import write_table


def drop_low_quality(
    spark: SparkSession,
    docs: str,
    labels: str,
    output: str,
    reject_share: float | None = None,
) -> None:
    """Keep documents that score above the threshold of a quality ranker trained on ``labels``."""
    tables = spark.read.parquet(docs), spark.read.parquet(labels)
    write_table(quality.drop_low_quality(*tables, reject_share), output)


def drop_copies(
    spark: SparkSession, docs: str, output: str, index: str | None = None
) -> None:
    """Deduplicate by text, keeping the last document. Save the hash index to ``index`` if given."""
    write_table(drop_exact_duplicates(spark.read.parquet(docs), index), output)


def drop_near_copies(
    spark: SparkSession, docs: str, output: str, percent: int = 75
) -> None:
    """Keep the first document of each cluster, using a Jaccard threshold of ``percent``."""
    write_table(
        drop_near_duplicates(spark.read.parquet(docs), SimilarityConfig(percent)),
        output,
    )


def drop_simhash_copies(
    spark: SparkSession, docs: str, output: str, distance: int = 3
) -> None:
    """Keep the first document of each SimHash cluster, using a maximum Hamming ``distance``."""
    write_table(
        drop_simhash_duplicates(spark.read.parquet(docs), SimHash(distance)), output
    )


def collapse_runs(
    spark: SparkSession,
    docs: str,
    output: str,
    min_words: int = 24,
    min_repeats: int = 3,
) -> None:
    """Collapse consecutive repetitions of a word sequence to the first occurrence."""
    rule = periodic_runs.RunRule(min_words, min_repeats)
    write_table(periodic_runs.collapse_runs(spark.read.parquet(docs), rule), output)


def cut_repeats(
    spark: SparkSession,
    docs: str,
    output: str,
    window: int = 50,
    length_in: str | None = None,
) -> None:
    """Remove passages of at least ``window`` words that also appear in an earlier document.

    The column named by ``length_in`` is updated with the character count of each modified text.
    """
    deduplicated = substring_dedup.cut_repeats(
        spark.read.parquet(docs), window, length_in=length_in
    )
    write_table(deduplicated, output)


def fingerprint(spark: SparkSession, docs: str, output: str, size: int = 128) -> None:
    """Write the ``size`` smallest shingle hashes of each document."""
    write_table(BottomKSketcher(size).of_documents(spark.read.parquet(docs)), output)


def search(
    spark: SparkSession, docs: str, queries: str, output: str, k: int = 50
) -> None:
    """Write the top ``k`` documents by BM25 score for each query (``query_id``, ``text``)."""
    tables = spark.read.parquet(docs), spark.read.parquet(queries)
    write_table(lexical_search.search(*tables, k), output)


def count_tokens(spark: SparkSession, docs: str, output: str, model: str) -> None:
    """Write each document's token count using a SentencePiece unigram model."""
    write_table(token_counts.count_tokens(spark.read.parquet(docs), model), output)


def encode_bytes(spark: SparkSession, docs: str, output: str, ranks: str) -> None:
    """Write each document's byte-level BPE token ids."""
    write_table(byte_bpe.encode(spark.read.parquet(docs), ranks), output)


def store_tokens(
    spark: SparkSession, docs: str, output: str, tokenizer: str, end_id: int
) -> None:
    """Write the token ids of all documents as compressed, searchable shards."""
    write_token_store(spark.read.parquet(docs), output, tokenizer, end_id)


def pack(
    spark: SparkSession,
    docs: str,
    output: str,
    tokenizer: str,
    end_id: int,
    tokens: int = packing.SequenceCapacity.tokens,
    documents: int | None = None,
    attention: int | None = None,
) -> None:
    """Pack the token ids of all documents into training sequences of at most ``tokens`` tokens.

    If set, ``documents`` limits the number of document chunks per sequence, and ``attention``
    limits the sum of their squared lengths.
    """
    capacity = packing.SequenceCapacity(tokens, documents, attention)
    packed = packing.pack_documents(
        spark.read.parquet(docs), tokenizer, end_id, capacity
    )
    write_table(packing.assemble_sequences(packed), output)


def format_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Write conversations as training texts, excluding any that are a prefix of a longer one."""
    write_table(chats.format_chats(spark.read.parquet(turns)), output)


COMMANDS = (
    drop_low_quality,
    drop_copies,
    drop_near_copies,
    drop_simhash_copies,
    collapse_runs,
    cut_repeats,
    fingerprint,
    search,
    count_tokens,
    encode_bytes,
    store_tokens,
    pack,
    format_chats,
)
