"""Shared assertions for sequence packing tests."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np

from linkloom.llm.packing import SequenceCapacity


def assert_packed(
    rows,
    tokens_by_doc: dict[int, list[int]],
    capacity: SequenceCapacity = SequenceCapacity(),
) -> dict:
    """Validate packed pieces against each document's token IDs and return them grouped by sequence."""
    max_length, expected = capacity.longest_piece, []
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        for piece_index, start in enumerate(range(0, len(tokens), max_length)):
            piece_tokens = np.array(tokens[start : start + max_length], "<u4")
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert sorted(row[:5] for row in rows) == expected

    pieces_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        pieces_by_sequence[row.sequence_id].append(row)
    for pieces in pieces_by_sequence.values():
        lengths = [row.length for row in pieces]
        assert [row.offset for row in pieces] == [0, *accumulate(lengths[:-1])]
        usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return pieces_by_sequence
