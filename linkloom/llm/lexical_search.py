"""BM25 top-k search over a corpus for a set of queries, e.g. to detect test set contamination.

A score is the inner product of the query's term weights and the document's impacts. Both are
integers, so scores do not depend on summation order. The corpus is scanned once to compute the
frequencies of the query terms. Each task then converts its term frequencies to impact vectors and
searches them in norm buckets. Only each task's top hits are shuffled, never texts or postings.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from linkloom.llm.corpus import assign_block, total_bytes, deduplicate_by_doc_id
from linkloom.llm.norm_buckets import TopProducts, Vectors
from linkloom.llm.ragged import RaggedArray, batch_ranges_by_size
from linkloom.llm.tasks import Columns, map_batches, map_texts, sanitize_utf8_texts
from linkloom.llm.words import EncodedWords, split_words
from linkloom.operators.ordering import top_per_group
from linkloom.scratch import materialize, measure, release

QUERY_BLOCK_BYTES = 2 * 1024 * 1024
VOCABULARY_BYTES = 4 * 1024 * 1024

# Byte lookup table: lowercase ASCII alphanumerics, map other ASCII to spaces, keep non-ASCII bytes.
_TERM_BYTES = np.array(
    [ord(byte.lower() if byte.isalnum() else " ") for byte in map(chr, range(128))]
    + list(range(128, 256)),
    np.uint8,
)
_IMPACTS_AT_ONCE = 1 << 21

_COUNTS = "n_terms long, terms array<int>, counts array<int>"
_HITS = "query_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Integer BM25, with ``k1`` in tenths and ``b`` in percent. All divisions round down."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        """Return the inverse document frequency in thousandths; 0 for near-ubiquitous terms."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def length_percents(
        self, lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return the length normalization in percent, using Python ints to avoid int64 overflow."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_documents) // n_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, counts: np.ndarray, length_percents: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies in millionths."""
        counts = counts.astype(np.int64)
        return (
            1_000_000_000 * counts // (1000 * counts + self.k1_tenths * length_percents)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    bm25: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents per query.

    ``queries`` has an integer ``query_id`` and a ``text``. Terms are runs of ASCII letters, digits
    and non-ASCII characters, with A to Z lowercased; repeated query terms count once. Only positive
    scores are returned, and ties are broken by ascending id. Null or termless queries have no hits,
    and such documents are excluded from the corpus statistics. In both inputs, rows with a null id
    are dropped and the rest are deduplicated by id, keeping the maximum text.

    Queries are sent to tasks in blocks of about ``block_bytes``. The corpus is scanned once per
    group of blocks whose combined vocabulary fits in ``vocabulary_bytes``. Both settings limit
    memory use and never affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    clean_queries = sanitize_utf8_texts(
        deduplicate_by_doc_id(queries.selectExpr("query_id AS doc_id", "text"))
    )
    n_blocks = max(1, math.ceil(total_bytes(clean_queries) / block_bytes))

    @lru_cache(maxsize=1)
    def load_block(block_id: int) -> _QueryBlock:
        rows = clean_queries.where(
            assign_block(n_blocks, "doc_id") == block_id
        ).toArrow()
        return _QueryBlock(rows["doc_id"].to_numpy(), _tokenize(rows["text"]))

    results = []
    for vocabulary, block_ids in _plan_passes(
        map(load_block, range(n_blocks)), vocabulary_bytes
    ):
        results += _run_search_pass(
            corpus, vocabulary, map(load_block, block_ids), k, bm25
        )
    return reduce(DataFrame.union, results)


class _QueryBlock(NamedTuple):
    """The ids and terms of a block of queries."""

    ids: np.ndarray
    terms: EncodedWords


def _plan_passes(
    blocks: Iterable[_QueryBlock], max_bytes: int
) -> Iterator[tuple[pa.Array, list[int]]]:
    """Group consecutive blocks by vocabulary size; yield each group's vocabulary and block ids."""
    vocabulary = pa.array([], pa.string())
    block_ids = []
    for block_id, block in enumerate(blocks):
        merged_vocabulary = pa.concat_arrays(
            [vocabulary, block.terms.vocabulary]
        ).unique()
        if block_ids and merged_vocabulary.nbytes > max_bytes:
            yield vocabulary, block_ids
            merged_vocabulary = block.terms.vocabulary
            block_ids = []
        vocabulary = merged_vocabulary
        block_ids.append(block_id)
    yield vocabulary, block_ids


def _run_search_pass(
    docs: DataFrame,
    vocabulary: pa.Array,
    blocks: Iterable[_QueryBlock],
    k: int,
    bm25: Bm25,
) -> list[DataFrame]:
    """Materialize term frequencies for ``vocabulary`` once, then rank documents for each block."""
    term_counts, corpus_stats = measure(
        map_texts(docs, partial(_count_terms, vocabulary), _COUNTS),
        n_documents="count_if(n_terms > 0)",
        n_terms="sum(n_terms)",
    )
    weights = np.zeros(len(vocabulary), np.int64)
    for term, doc_freq in (
        term_counts.select(explode("terms")).groupBy("col").count().collect()
    ):
        weights[term] = bm25.weight(doc_freq, corpus_stats["n_documents"])
    n_salts = math.isqrt(len(term_counts.inputFiles())) + 1
    results = []
    for query_ids, words in blocks:
        terms = words.mapped(
            pc.index_in(words.vocabulary, vocabulary).to_numpy()
        ).distinct()
        search_fn = partial(
            _top_k_per_partition,
            query_ids,
            Vectors(terms, weights[terms.values]),
            k,
            bm25,
            corpus_stats,
        )
        results.append(
            _merge(
                map_batches(term_counts.where("size(terms) > 0"), search_fn, _HITS),
                k,
                n_salts,
            )
        )
    release(term_counts)
    return results


def _merge(hits: DataFrame, k: int, n_salts: int) -> DataFrame:
    """Merge per-partition top-k hits in two stages, salting the first to limit fan-in per query."""
    salted_top_k = top_per_group(
        hits, f"query_id, pmod(xxhash64(doc_id), {n_salts})", k, "score", "doc_id"
    )
    top_k = top_per_group(salted_top_k.drop("place"), "query_id", k, "score", "doc_id")
    return materialize(top_k.selectExpr("query_id", "place AS rank", "doc_id", "score"))


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    raw = RaggedArray.from_binary(texts)
    return split_words(
        raw.with_values(_TERM_BYTES[raw.values]).to_binary().cast(pa.string())
    )


def _count_terms(wanted: pa.Array, texts: pa.Array) -> Columns:
    """Return each text's total term count and the frequencies of its ``wanted`` terms."""
    words = _tokenize(texts)
    terms = words.mapped(pc.index_in(words.vocabulary, wanted).fill_null(-1).to_numpy())
    matched = terms.where(terms.values >= 0)
    row_prefixes = np.arange(len(matched) + 1) << 32
    packed_keys, counts = np.unique(
        matched.each(row_prefixes[:-1]) + matched.values, return_counts=True
    )
    doc_terms = RaggedArray(
        packed_keys.astype(np.int32), np.searchsorted(packed_keys, row_prefixes)
    )
    return {
        "n_terms": terms.lengths,
        "terms": doc_terms.to_list(),
        "counts": doc_terms.with_values(counts.astype(np.int32)).to_list(),
    }


def _top_k_per_partition(
    query_ids: np.ndarray,
    queries: Vectors,
    k: int,
    bm25: Bm25,
    corpus: dict[str, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    top_k = TopProducts(queries, k)
    for batch in batches:
        for start, end in batch_ranges_by_size(
            batch["terms"].value_lengths().to_numpy(), _IMPACTS_AT_ONCE
        ):
            rows = batch.slice(start, end - start)
            counts = RaggedArray.from_list(rows["counts"])
            length_percents = bm25.length_percents(rows["n_terms"].to_numpy(), **corpus)
            impacts = bm25.impacts(counts.values, counts.each(length_percents))
            vectors = Vectors(RaggedArray.from_list(rows["terms"]), impacts)
            # Drop terms from other query blocks, which would inflate norms and loosen the bounds.
            is_query_term = np.isin(vectors.axes.values, queries.axes.values)
            top_k.offer(rows["doc_id"].to_numpy(), vectors.where(is_query_term))
    query_indices, doc_ids, scores = top_k.hits
    yield {"query_id": query_ids[query_indices], "doc_id": doc_ids, "score": scores}
