"""Batch encoding of texts to token ids using a ``tokenizers`` tokenizer file."""

import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkloom.llm.ragged import RaggedArray
from linkloom.llm.words import (
    WordCache,
    EncodedWords,
    dictionary_encode_words,
    to_python_list,
    split_words,
)

# Binary columns of token ids hold little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256
_SAMPLE_WORDS = ("The", "it", "'s", "12", "?!", "\N{COMBINING ACUTE ACCENT}e", "가람")
_SAMPLE_SEPARATORS = (*" \t\n\v\f\r", "  ")
_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``).

    Tasks open vocabulary files directly, so the path must exist on every executor.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def token_ids(texts: pa.Array, path: str, end_id: int) -> RaggedArray:
    """Encode each text without truncating it or adding special tokens, then append ``end_id``."""
    return _load(path).encode(texts).padded(1, end_id)


class _Encoder:
    """Encodes each distinct word only once if the tokenizer treats words independently.

    Independence is checked by probing the tokenizer with sample texts and its added tokens.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        samples = [*_SAMPLE_WORDS, *added_tokens]
        pairs = product(_SAMPLE_WORDS, _SAMPLE_SEPARATORS, _SAMPLE_WORDS)
        whitespace_samples = [
            *samples,
            *(sep + first + sep + second + sep for first, sep, second in pairs),
        ]
        punctuation_samples = [
            word + mark for word in samples for mark in ("", "?!", *_PUNCTUATION)
        ]
        self._by_word = self._is_unaffected(whitespace_samples, split_words)
        self._by_core = self._is_unaffected(
            punctuation_samples, _split_trailing_punctuation
        )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return self._encode_each(to_python_list(texts))
        words = split_words(texts)
        if not self._by_core:
            return words.spelled(RaggedArray.from_list(self._memo(words.vocabulary)))
        parts = _split_trailing_punctuation(words.vocabulary)
        return words.spelled(
            parts.spelled(RaggedArray.from_list(self._memo(parts.vocabulary)))
        )

    def _is_unaffected(
        self, samples: list[str], split: Callable[[pa.Array], EncodedWords]
    ) -> bool:
        """Return whether the samples encode to the same token ids with and without ``split``."""
        parts = split(pa.array(samples))
        split_ids = parts.spelled(self._encode_each(to_python_list(parts.vocabulary)))
        return split_ids.to_list() == self._encode_each(samples).to_list()

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        rows = [np.array(encode([text])[0].ids, TOKEN_ID_DTYPE) for text in texts]
        return RaggedArray.of_lengths(
            np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *rows]), [*map(len, rows)]
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        order = np.argsort([word.isalpha() for word in words], kind="stable")
        batches = np.split(order, range(_WORDS_PER_CALL, len(words), _WORDS_PER_CALL))
        ids, lengths = zip(
            *(self._encode_run([words[i] for i in batch.tolist()]) for batch in batches)
        )
        encoded = RaggedArray.of_lengths(np.concatenate(ids), np.concatenate(lengths))
        return encoded.take(np.argsort(order, kind="stable")).to_list()

    def _encode_run(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the flattened token ids and per-word token counts.

        Encoding one string is twice as fast as encoding a word list. If alphabetic words produce as
        many end-of-word tokens as there are words, each has exactly one, which marks its boundary.
        """
        if all(map(str.isalpha, words)) and self._ends_word.any():
            ids = self._encode_each([" ".join(words)]).values
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, TOKEN_ID_DTYPE), np.bincount(
            word_ids, minlength=len(words)
        )


def _split_trailing_punctuation(words: pa.Array) -> EncodedWords:
    """Split each word into its letters (with ASCII lowercased) and its trailing punctuation.

    Words that don't match this pattern are unchanged and get an empty second part. Punctuation
    after a non-ASCII letter also stays attached, because a normalizer may decompose that letter
    into a letter and a symbol that merges with the punctuation.
    """
    stripped = pc.ascii_rtrim(words, _PUNCTUATION)
    is_alpha = pc.utf8_is_alpha(stripped)
    raw = RaggedArray.from_binary(pc.if_else(is_alpha, pc.ascii_lower(words), words))
    split_at = pc.binary_length(pc.if_else(is_alpha, stripped, words)).to_numpy()
    split_at = np.where(
        raw.values[raw.starts + split_at - 1] < 0x80, split_at, raw.lengths
    )
    parts = RaggedArray.of_lengths(
        raw.values, np.column_stack([split_at, raw.lengths - split_at]).ravel()
    )
    offsets = pa.array(2 * np.arange(len(words) + 1), pa.int32())
    return dictionary_encode_words(
        pa.ListArray.from_arrays(offsets, parts.to_binary().cast(pa.string()))
    )


@lru_cache(maxsize=1)
def _load(path: str) -> _Encoder:
    return _Encoder(path)
