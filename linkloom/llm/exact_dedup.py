"""Exact deduplication with an extendible hash index on shared storage, using Spark built-ins.

Texts are hashed to keys, and the directory grows until each bucket (a key range) fits in one task.
That task compares texts with the same key byte for byte, merges duplicates, chains hash collisions
and writes the bucket's file. Texts with a unique key are not shuffled to it, and duplicates of very
frequent texts are pre-aggregated.

The index folder contains ``directory`` and ``buckets``. A bucket has one entry per distinct text:
``key``, ``link`` (its position in the key's collision chain), ``keep_id``, ``group_size``, a
SHA-256 ``digest``, and the ``text`` itself when it is needed to resolve a collision.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    shiftleft,
    shiftrightunsigned,
    translate,
    xxhash64,
)

from linkloom.llm.corpus import select_texts, deduplicate_by_doc_id, exclude_documents
from linkloom.llm.hash_directory import (
    KEY_BITS,
    SLOTS_SCHEMA,
    Directory,
    assign_buckets,
)
from linkloom.operators.joins import skew_safe_join, sized
from linkloom.scratch import materialize, measure, new_path, release

BUCKET_BYTES = 32 * 1024 * 1024

_DIGEST_SQL = "unhex(sha2(text, 256)) AS digest"
_ENTRY_BYTES = 80
# A single key cannot be split across buckets, so keys with more rows than this are pre-aggregated.
_MAX_ROWS_PER_KEY = 16


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared byte for byte, with null treated as empty. The largest id in each duplicate
    group is kept. Rows with a null id are dropped, and duplicate ids count once. The index is
    written to ``index_path``, which must not exist, or to the shared folder by default.
    ``bucket_bytes`` and ``key_bits`` never affect the result; shorter keys only add collisions.
    """
    dedup_results = _compute_duplicates(
        select_texts(deduplicate_by_doc_id(docs)), index_path, bucket_bytes, key_bits
    )
    hex_digest = translate(F.hex("digest"), "ABCDEF", "abcdef")
    return dedup_results.withColumn("text_sha256", hex_digest).drop("digest")


def drop_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    unique_id_docs = deduplicate_by_doc_id(docs)
    dedup_results = _compute_duplicates(
        select_texts(unique_id_docs), index_path, BUCKET_BYTES, KEY_BITS
    )
    return exclude_documents(unique_id_docs, dedup_results.where("NOT kept"))


def find_indexed_duplicates(
    docs: DataFrame, index_path: str, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for rows whose text is in a stored index.

    This checks a new batch against a corpus without rereading the corpus, so texts are compared by
    digest. Null text is treated as empty, and rows with null or duplicate ids are included.
    """
    doc_keys = _add_hash_key(select_texts(docs), key_bits).selectExpr(
        "doc_id", "key", _DIGEST_SQL
    )
    entries = docs.sparkSession.read.parquet(f"{index_path}/buckets")
    matches = skew_safe_join(
        _assign_stored_buckets(doc_keys, index_path),
        entries,
        ["bucket", "key", "digest"],
    )
    return matches.select("doc_id", "keep_id", "group_size")


def _add_hash_key(texts: DataFrame, key_bits: int) -> DataFrame:
    if not 1 <= key_bits <= KEY_BITS:
        raise ValueError(f"a key has from 1 to {KEY_BITS} bits")
    key = shiftleft(
        shiftrightunsigned(xxhash64("text"), 64 - key_bits), KEY_BITS - key_bits
    )
    return texts.withColumn("key", key)


def _assign_stored_buckets(df: DataFrame, path: str) -> DataFrame:
    """Add a ``bucket`` column by looking up each row's ``key`` in the stored directory."""
    return assign_buckets(
        df, df.sparkSession.read.schema(SLOTS_SCHEMA).parquet(f"{path}/directory")
    )


def _compute_duplicates(
    texts: DataFrame, path: str | None, bucket_bytes: int, key_bits: int
) -> DataFrame:
    keyed_texts = _add_hash_key(texts, key_bits)
    doc_keys = materialize(
        keyed_texts.selectExpr(
            "doc_id", "key", _DIGEST_SQL, "octet_length(text) AS n_bytes"
        )
    )
    shuffle_bytes_sql = f"""
        CASE WHEN count(*) = 1 THEN 0
             WHEN count(*) > {_MAX_ROWS_PER_KEY} THEN max(n_bytes)
             ELSE sum(n_bytes) END
    """
    key_aggregates = doc_keys.groupBy("key").agg(
        expr("count(*) AS n_rows"),
        expr(f"{_ENTRY_BYTES} + {shuffle_bytes_sql} AS load"),
    )
    key_stats, metrics = measure(key_aggregates, total="nvl(sum(load), 0)")
    shared_keys = sized(key_stats.where("n_rows > 1").select("key", "n_rows"))
    shared_key_docs = materialize(skew_safe_join(keyed_texts, shared_keys, "key"))

    directory = Directory.fitted(key_stats, metrics["total"], bucket_bytes)
    path = path or new_path(texts.sparkSession)
    entries = _build_index_entries(
        skew_safe_join(doc_keys, shared_keys, "key", "left_anti"), shared_key_docs
    )
    index = _write_index(entries, directory, path)
    result = materialize(
        _probe_index(index, _assign_stored_buckets(doc_keys, path), shared_key_docs)
    )
    release(doc_keys, key_stats, shared_key_docs)
    return result


def _build_index_entries(
    unique_key_docs: DataFrame, shared_key_docs: DataFrame
) -> DataFrame:
    """Build bucket task input: ``key``, ``keep_id``, ``group_size``, and ``text`` or ``digest``."""
    unique_key_entries = unique_key_docs.selectExpr(
        "key", "string(NULL) AS text", "doc_id AS keep_id", "1L AS group_size", "digest"
    )
    is_hot_key = col("n_rows") > _MAX_ROWS_PER_KEY
    rare_key_entries = shared_key_docs.where(~is_hot_key).selectExpr(
        "key", "text", "doc_id", "1L"
    )
    hot_key_groups = shared_key_docs.where(is_hot_key).groupBy("key", "text")
    shared_key_entries = rare_key_entries.union(
        hot_key_groups.agg(F.max("doc_id"), count("*"))
    )
    return unique_key_entries.union(shared_key_entries.selectExpr("*", "NULL"))


def _write_index(entries: DataFrame, directory: Directory, path: str) -> DataFrame:
    """Deduplicate, chain and write entries with one task per bucket, then read the index back."""
    spark = entries.sparkSession
    directory.table(spark).write.parquet(f"{path}/directory")
    partitioned_entries = _assign_stored_buckets(entries, path).repartitionById(
        len(directory.buckets), "bucket"
    )
    distinct_entries = partitioned_entries.groupBy(
        "bucket", "key", "text", "digest"
    ).agg(expr("max(keep_id) AS keep_id"), expr("sum(group_size) AS group_size"))
    chains = distinct_entries.selectExpr(
        "bucket",
        "key",
        "row_number() OVER (PARTITION BY bucket, key ORDER BY text) - 1 AS link",
        "keep_id",
        "group_size",
        "nvl(digest, unhex(sha2(text, 256))) AS digest",
        "if(count(*) OVER (PARTITION BY bucket, key) > 1, text, NULL) AS text",
    )
    chains.write.parquet(f"{path}/buckets")
    return spark.read.schema(chains.schema).parquet(f"{path}/buckets")


def _probe_index(
    index: DataFrame, doc_keys: DataFrame, shared_key_docs: DataFrame
) -> DataFrame:
    """Look up each document's index entry by key, comparing texts to resolve hash collisions."""
    columns = ("doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest")
    key_matches = skew_safe_join(
        doc_keys.drop("digest"), index.where("text IS NULL"), ["bucket", "key"]
    )
    text_matches = skew_safe_join(
        shared_key_docs, index.where("text IS NOT NULL"), ["key", "text"]
    )
    return key_matches.selectExpr(*columns).union(text_matches.selectExpr(*columns))
