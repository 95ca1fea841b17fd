"""Byte-level BPE encoding and decoding using a ranks file in the ``tiktoken`` format.

The bytes of a batch's pre-tokens form one linked list, and every mergeable pair is held in a
priority queue by rank. All occurrences of the lowest-ranked pair are merged, and only the adjacent
pairs are re-queued. Nothing is scanned twice, so a pre-token of a million bytes costs no more than
a million bytes of short words.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from linkloom.llm.ragged import RaggedArray, batch_ranges_by_size, running_sum
from linkloom.llm.rank_queue import RankQueue
from linkloom.llm.tasks import Columns, map_batches, map_texts
from linkloom.llm.words import WordCache, split_before

# The GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_BATCH = 1024 * 1024


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, even if its id is null or duplicated.

    Null and empty texts produce no tokens. Each match of ``pattern`` is encoded separately, and
    text is never interpreted as a special token. ``round_trip`` also decodes the ids into a binary
    ``decoded`` column, for auditing a vocabulary.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _load(ranks_file, pattern)
        ids = codec.encode(texts)
        audit_columns = {"decoded": codec.decode(ids).to_binary()} if round_trip else {}
        return {"token_ids": ids.to_list(), **audit_columns}

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return map_texts(docs, encode_batch, schema)


def decode(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and a binary ``decoded`` column.

    The output is binary because a slice of a text's ids may end mid-character. Null arrays and
    null ids produce no bytes. Out-of-vocabulary ids decode to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = _load(ranks_file, SPLIT_PATTERN)
        for batch in batches:
            for start, end in batch_ranges_by_size(
                batch["token_ids"].value_lengths().to_numpy(), _IDS_PER_BATCH
            ):
                chunk = batch.slice(start, end - start)
                decoded = codec.decode(RaggedArray.from_list(chunk["token_ids"]))
                yield {"doc_id": chunk["doc_id"], "decoded": decoded.to_binary()}

    token_ids_sql = (
        "nvl(array_compact(cast(token_ids AS array<long>)), array()) AS token_ids"
    )
    input_df = df.selectExpr("bigint(doc_id) AS doc_id", token_ids_sql)
    return map_batches(input_df, decode_batches, "doc_id long, decoded binary")


class BytePairCodec:
    """BPE codec that repeatedly merges the lowest-ranked adjacent pair, leftmost first.

    A token's rank is its id, and a pre-token that is already in the vocabulary is never split.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._mask_unassigned = normalizers.Replace(
            Regex(r"\p{Cn}"), "\uffff"
        ).normalize_str
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRanks(ranks)
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._pairs.none + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = RaggedArray.from_binary(pa.array(tokens))
        # Matches of the default pattern never cross from non-whitespace into whitespace.
        self._separators = " \n" if pattern == SPLIT_PATTERN else ""
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text into token ids."""
        words = split_before(texts, self._separators)
        return words.spelled(RaggedArray.from_list(self._memo(words.vocabulary)))

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids into bytes."""
        unknown_id = self._pairs.none
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        return self._tokens.take(lookup_ids).joined(ids.bounds)

    def _split(self, word: str) -> list[str]:
        """Split a word into pre-tokens using the same Unicode version as tokenizer libraries.

        The ``regex`` module recognises newer letters and digits, so they are masked as unassigned.
        """
        if word.isascii() or (masked := self._mask_unassigned(word)) == word:
            return self._pattern.findall(word)
        return [
            word[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        matches = [self._split(word) for word in words]
        pre_tokens = [match.encode() for match in chain.from_iterable(matches)]
        vocab_ids = np.array(
            [self._ranks.get(token, -1) for token in pre_tokens], np.int32
        )
        in_vocab = vocab_ids >= 0
        raw_bytes = RaggedArray.from_binary(pa.array(pre_tokens, pa.large_binary()))
        lengths = np.where(in_vocab, 1, raw_bytes.lengths)
        symbols = RaggedArray.gather(
            self._byte_ids[raw_bytes.values], raw_bytes.starts, lengths
        )
        symbols.values[symbols.starts[in_vocab]] = vocab_ids[in_vocab]
        merged = _SymbolList(symbols, self._pairs).merge_all()
        return merged.joined(
            running_sum([len(word_matches) for word_matches in matches])
        ).to_list()


class _PairRanks:
    """Maps a token pair to its merged token's rank, or to the sentinel ``none`` if unmergeable."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.none = max(ranks.values()) + 1
        self._base = np.int64(self.none + 1)
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, merged = np.array([*merges, (self.none,) * 3], np.int32).T
        order = np.lexsort((right, left))
        self._keys = (left * self._base + right)[order]
        self._merged = merged[order]

    def __call__(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = left * self._base + right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._merged[indices], self.none)


class _SymbolList:
    """Doubly linked list of symbols, with pre-tokens separated by a sentinel that never merges."""

    def __init__(self, pre_tokens: RaggedArray, pairs: _PairRanks):
        self._pairs = pairs
        self._symbols = np.insert(pre_tokens.values, pre_tokens.bounds, pairs.none)
        self._fences = pre_tokens.bounds + np.arange(len(pre_tokens.bounds))
        positions = np.arange(len(self._symbols))
        self._next = positions + 1
        self._previous = positions - 1
        self._pair_at = pairs(self._symbols, np.roll(self._symbols, -1))
        self._queue = RankQueue(pairs.none)
        self._queue.push(self._pair_at, positions)

    def merge_all(self) -> RaggedArray:
        """Apply all possible merges and return the token ids of each pre-token."""
        while self._queue:
            rank, queued_positions = self._queue.pop()
            valid_positions = queued_positions[self._pair_at[queued_positions] == rank]
            if len(valid_positions):
                valid_positions.sort()
                self._merge(rank, valid_positions)
        with_sentinels = RaggedArray(self._symbols[:-1], self._fences)
        return with_sentinels.where(with_sentinels.values != self._pairs.none)

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge the pairs starting at ``candidates``, as a sequential left-to-right pass would."""
        left_pos = self._without_overlaps(candidates)
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        prev_symbols = self._symbols[self._previous[left_pos]]
        prev_symbols[1:][next_pos[:-1] == left_pos[1:]] = rank
        prev_ranks = self._pairs(prev_symbols, rank)
        next_ranks = self._pairs(rank, self._symbols[next_pos])
        # If ranks are not in training order, a new pair can take priority over the remaining ones.
        higher_priority = (np.minimum(prev_ranks, next_ranks) < rank).nonzero()[0]
        if len(higher_priority):
            left_pos, right_pos, next_pos, prev_ranks, next_ranks = (
                values[: higher_priority[0] + 1]
                for values in (left_pos, right_pos, next_pos, prev_ranks, next_ranks)
            )
            deferred_pos = candidates[candidates > left_pos[-1]]
            self._queue.push(self._pair_at[deferred_pos], deferred_pos)
        self._symbols[left_pos] = rank
        self._symbols[right_pos] = self._pair_at[right_pos] = self._pairs.none
        self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
        prev_pos = self._previous[left_pos]
        self._pair_at[left_pos] = next_ranks
        self._pair_at[prev_pos] = prev_ranks
        changed_pos = np.concatenate([left_pos, prev_pos])
        self._queue.push(np.concatenate([next_ranks, prev_ranks]), changed_pos)

    def _without_overlaps(self, candidates: np.ndarray) -> np.ndarray:
        """Keep every other pair in each overlapping run (e.g. "aaaa"), starting with the first."""
        overlaps = self._next[candidates[:-1]] == candidates[1:]
        if not overlaps.any():
            return candidates
        indices = np.arange(len(candidates))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return candidates[(indices - run_starts) % 2 == 0]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


@lru_cache(maxsize=1)
def _load(ranks_file: str, pattern: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(ranks_file), pattern)
