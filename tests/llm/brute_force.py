"""Brute-force reference implementations of the LLM operators, over texts keyed by document ID."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingles(text: str, length: int = 5) -> set[tuple[str, ...]]:
    words = words_of(text.encode().lower().decode())
    starts = range(max(len(words) - length + 1, 1)) if words else []
    return {tuple(words[start : start + length]) for start in starts}


def links(texts: dict[int, str], threshold_percent: int = 75, length: int = 5) -> dict:
    """Map each ID pair that meets the Jaccard threshold to its intersection and union sizes."""
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in texts.items()}
    similar_pairs = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            similar_pairs[left_id, right_id] = (intersection_size, union_size)
    return similar_pairs


def components(
    texts: dict[int, str], threshold_percent: int = 75, length: int = 5
) -> dict[int, int]:
    return assign_component_ids(texts, links(texts, threshold_percent, length))


def assign_component_ids(ids, pairs) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in ids}
    for left_id, right_id in pairs:
        if groups[left_id] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


def find_duplicate_positions(
    texts: dict[int, str], window_size: int = 50
) -> dict[int, set[int]]:
    """Return each document's word positions in windows that also occur in a lower-ID document."""
    first_doc_by_window, positions = {}, {}
    for doc_id in sorted(texts):
        words, positions[doc_id] = words_of(texts[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                positions[doc_id].update(range(start, start + window_size))
    return positions


def remove_duplicate_spans(texts: dict[int, str]) -> dict[int, list[str]]:
    return {
        doc_id: [
            word
            for i, word in enumerate(words_of(texts[doc_id]))
            if i not in duplicate_positions
        ]
        for doc_id, duplicate_positions in find_duplicate_positions(texts).items()
    }


def simhash(text: str, length: int = 3, seed: int = 42) -> int:
    words = words_of(text.encode().lower().decode())
    starts = range(max(len(words) - length + 1, 1)) if words else []
    encoded_shingles = (
        " ".join(words[start : start + length]).encode() for start in starts
    )
    hashes = [xxhash.xxh64_intdigest(shingle, seed) for shingle in encoded_shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[tuple[int, int], int]:
    pairs = combinations(sorted(fingerprints.items()), 2)
    return {
        (a, b): distance
        for (a, x), (b, y) in pairs
        if (distance := (x ^ y).bit_count()) <= max_distance
    }


def find_periodic_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run by checking every possible period."""
    codes = np.unique(words, return_inverse=True)[1]
    periods_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.pad(codes[period:] == codes[:-period], 1)
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = ends - starts + period
        for i in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            periods_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, p) for span, p in periods_by_span.items()), key=lambda run: run[::2]
    )


def remove_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    repeat_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in repeat_positions]


def bm25_top_k(
    texts: dict[int, str],
    queries: dict[int, str],
    k: int = 50,
    k1: int = 20,
    b: int = 50,
) -> list[tuple[int, int, int, int]]:
    """Score every document and return each query's top ``k`` as (query_id, rank, doc_id, score)."""

    def count_terms(text: str) -> Counter:
        pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
        return Counter(re.findall(pattern, text.encode().lower().decode()))

    docs = {
        doc_id: doc_terms
        for doc_id, text in texts.items()
        if (doc_terms := count_terms(text))
    }
    doc_frequencies = Counter(term for doc_terms in docs.values() for term in doc_terms)
    total_terms = sum(doc_terms.total() for doc_terms in docs.values())

    def score(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * len(docs) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_frequencies[term] + 1))
            )
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + k1 * length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    hits = []
    for query_id, query_terms in zip(queries, map(count_terms, queries.values())):
        top_k = sorted(
            (-score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in docs.items()
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits
