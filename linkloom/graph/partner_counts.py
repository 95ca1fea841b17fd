"""Count, within one task, how many lists each article co-occurs in with each of its partners."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTPUT_COLUMNS = ["page_id", "related_id", "both_linkers", "known", "shared", "in_long"]
PAIRS_PER_BATCH = 100_000


def find_top_partner_candidates(
    adjacency_lists: pa.Table, k: int, num_metadata_fields: int
) -> pa.Table:
    """Return top-``k`` partner candidates for each query page and each page without a home bucket.

    Each row is an adjacency list with an ``is_short`` flag, the ``ids`` and in-degrees
    (``linkers``) of its targets, and the targets that are query pages (``askers``) or have no home
    bucket (``homeless``). For some targets, ``marks`` holds the id followed by
    ``num_metadata_fields`` values: the hub bitmask, the number of long lists and their signature.
    All lists that contain a query page must be present.
    """

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(adjacency_lists[name]).to_numpy()

    ids, first_idx, target_idx = np.unique(
        flatten_column("ids"), return_index=True, return_inverse=True
    )
    in_degrees = flatten_column("linkers")[first_idx]
    is_unassigned = np.isin(ids, flatten_column("homeless"))
    metadata_rows = flatten_column("marks").reshape(-1, 1 + num_metadata_fields)
    metadata = np.zeros((num_metadata_fields, len(ids)), np.int64)
    metadata[:, ids.searchsorted(metadata_rows[:, 0])] = metadata_rows[:, 1:].T
    hub_mask, num_long, *signature = metadata
    sizes = pc.list_value_length(adjacency_lists["ids"]).to_numpy()
    end_offsets = sizes.cumsum()
    is_short = adjacency_lists["is_short"].to_numpy()
    query_idx = ids.searchsorted(flatten_column("askers"))
    row_idx = np.arange(len(adjacency_lists)).repeat(
        pc.list_value_length(adjacency_lists["askers"]).to_numpy()
    )
    order = query_idx.argsort()
    batch_ids = (np.bincount(query_idx, sizes[row_idx]).cumsum() // PAIRS_PER_BATCH)[
        query_idx[order]
    ]
    candidates = []
    for batch in np.split(order, 1 + np.flatnonzero(np.diff(batch_ids))):
        batch_queries = query_idx[batch]
        batch_rows = row_idx[batch]
        row_sizes = sizes[batch_rows]
        partner_idx = target_idx[
            np.arange(row_sizes.sum())
            + (end_offsets[batch_rows] - row_sizes.cumsum()).repeat(row_sizes)
        ]
        # Sorting the packed keys groups co-occurrences by pair. The lowest bit flags a short list.
        pair_keys = (batch_queries << 32 | is_short[batch_rows]).repeat(
            row_sizes
        ) | partner_idx << 1
        pair_keys = np.sort(pair_keys[partner_idx != batch_queries.repeat(row_sizes)])
        starts = _run_starts(pair_keys >> 1)
        a, b = pair_keys[starts] >> 32, (pair_keys[starts] & 0xFFFFFFFF) >> 1
        shared_hubs = _popcount(hub_mask[a] & hub_mask[b])
        degree_sum = in_degrees[a] + in_degrees[b]
        base_overlap = np.add.reduceat(pair_keys & 1, starts) + shared_hubs
        overlap = np.diff(starts, append=len(pair_keys)) + shared_hubs
        max_overlap = base_overlap + np.minimum(num_long[a], num_long[b])
        thresholds = _estimate_thresholds(
            a, overlap / (degree_sum - overlap), max(k, 1)
        )
        candidate_idx = np.flatnonzero(
            (max_overlap / (degree_sum - max_overlap) >= thresholds) | is_unassigned[b]
        )
        a, b, base_overlap, overlap = (
            a[candidate_idx],
            b[candidate_idx],
            base_overlap[candidate_idx],
            overlap[candidate_idx],
        )
        hamming_distance = sum(_popcount(word[a] ^ word[b]) for word in signature)
        max_long_overlap = np.min(
            [
                num_long[a],
                num_long[b],
                (num_long[a] + num_long[b] - hamming_distance) // 2,
            ],
            axis=0,
        )
        pairs = np.stack(
            [
                ids[a],
                ids[b],
                in_degrees[a] + in_degrees[b],
                base_overlap,
                overlap,
                max_long_overlap,
            ]
        )
        reversed_pairs = pairs[:, is_unassigned[b]][[1, 0, 2, 3, 4, 5]]
        candidates += [
            _select_candidates(pairs, k),
            _select_candidates(reversed_pairs, k),
        ]
    return pa.table(list(np.concatenate(candidates, axis=1)), names=OUTPUT_COLUMNS)


def _estimate_thresholds(
    page_idx: np.ndarray, similarity: np.ndarray, k: int
) -> np.ndarray:
    """Return, for each pair, a lower bound on its page's ``k``-th highest similarity.

    A page's partners are split into ``k`` chunks, and the bound is the smallest chunk maximum.
    It is 0 for pages with fewer than ``k`` partners.
    """
    starts = _run_starts(page_idx)
    counts = np.diff(starts, append=len(page_idx))
    chunk_starts = (
        starts[:, None]
        + counts[:, None] * np.arange(min(k, counts.max(initial=1))) // k
    )
    thresholds = (
        np.maximum.reduceat(similarity, chunk_starts.ravel())
        .reshape(chunk_starts.shape)
        .min(axis=1)
    )
    return np.where(counts >= k, thresholds, 0).repeat(counts)


def _select_candidates(pairs: np.ndarray, k: int) -> np.ndarray:
    """Keep each page's top ``k`` pairs, plus any that could match the last once long lists count.

    Each page's partners arrive in ascending id order, which the stable sort preserves for ties.
    """
    page_ids, _, degree_sum, base_overlap, overlap, max_long_overlap = pairs
    similarity = overlap / (degree_sum - overlap)
    max_overlap = base_overlap + max_long_overlap
    order = np.lexsort((-similarity, page_ids))
    _, starts, counts = np.unique(
        page_ids[order], return_index=True, return_counts=True
    )
    thresholds = similarity[order[starts + np.clip(k, 1, counts) - 1]].repeat(counts)
    may_reach_top_k = (max_overlap > overlap)[order] & (
        (max_overlap / (degree_sum - max_overlap))[order] >= thresholds
    )
    return pairs[
        :, order[(np.arange(len(order)) - starts.repeat(counts) < k) | may_reach_top_k]
    ]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1) != 0)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64)).astype(np.int64)
