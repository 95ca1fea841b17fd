"""Language-agnostic surface features for classifying text quality."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkloom.llm.ragged import RaggedArray
from linkloom.llm.words import (
    EncodedWords,
    dictionary_encode_words,
    split_words,
    extend_window_hashes,
)

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"()[]{}<>\"'",
    "symbols": b"#$%&*+-/=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text features, keyed by name. Values are finite, and zero for empty texts."""
    words = split_words(texts)
    return (
        _byte_features(texts)
        | _word_features(words)
        | _repetition_features(texts, words)
    )


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    raw = RaggedArray.from_binary(texts)
    counts = np.array([np.bincount(raw[row], minlength=256) for row in range(len(raw))])
    freqs = _safe_ratio(counts, raw.lengths[:, None])
    return {
        "log_bytes": np.log1p(raw.lengths),
        "byte_entropy": -(freqs * np.log2(np.where(counts > 0, freqs, 1))).sum(axis=1),
        **{
            name: freqs[:, list(members)].sum(axis=1)
            for name, members in _BYTE_CLASSES.items()
        },
    }


def _word_features(words: EncodedWords) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    n_words = words.codes.lengths
    lengths = pc.utf8_length(vocabulary)
    is_alpha = pc.utf8_is_alpha(vocabulary)
    vocab_features = {
        "word_length": lengths,
        "plain_words": is_alpha,
        "short_plain_words": pc.and_(is_alpha, pc.less_equal(lengths, 3)),
        "overlong_words": pc.greater(lengths, 25),
        "upper_case_words": pc.utf8_is_upper(vocabulary),
        "capitalised_words": pc.utf8_is_title(vocabulary),
        "words_with_letters": pc.match_substring_regex(vocabulary, r"\pL"),
    }
    return {
        name: _safe_ratio(
            words.mapped(feature.to_numpy(zero_copy_only=False)).sums(), n_words
        )
        for name, feature in vocab_features.items()
    }


def _repetition_features(texts: pa.Array, words: EncodedWords) -> dict[str, np.ndarray]:
    codes, hashes = words.codes, words.hashes()
    lines = dictionary_encode_words(pc.split_pattern(texts, "\n"))
    is_nonempty = lines.mapped(pc.binary_length(lines.vocabulary).to_numpy() > 0).values
    sequences = {
        "repeated_words": codes,
        "repeated_word_pairs": extend_window_hashes(hashes, 1, 2),
        "repeated_passages": extend_window_hashes(hashes, 1, 8),
        "repeated_lines": lines.codes.where(is_nonempty),
    }
    duplicate_ratios = {
        name: _safe_ratio(
            sequence.lengths - sequence.distinct().lengths, sequence.lengths
        )
        for name, sequence in sequences.items()
    }
    n_adjacent_repeats = codes.with_values(~codes.is_change()).sums()
    return {
        **duplicate_ratios,
        "stuttered_words": _safe_ratio(n_adjacent_repeats, codes.lengths),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
