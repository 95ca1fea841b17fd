"""Token counting for unigram vocabularies, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position.
The Viterbi recurrence tracks the best score and its piece count at each end position, so
neither the lattice nor the piece sequence is stored.
"""

import math
import re
from array import array
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from linkloom.llm.ragged import RaggedArray
from linkloom.llm.tasks import map_texts
from linkloom.llm.words import WordCache, EncodedWords, to_python_list, split_before

# SentencePiece constants: the marker that replaces a space, the penalty subtracted from the lowest
# piece score for unknown characters, and the magnitude above which a path score resets to zero.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_MAX_SCORE = 100_000.0

# Upper bound on the relative error of a float32 addition, including a safety margin.
_FLOAT32_ROUNDING_ERROR = 1.01 * 2.0**-24

_WORDS_PER_BATCH = 512
_SEGMENTATION_TYPE = pa.struct(
    [
        ("tokens", pa.int32()),
        ("sure_below", pa.float64()),
        ("addends", pa.list_(pa.float32())),
    ]
)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, without filtering or deduplicating ids.

    Null and empty texts have 0 tokens. Pieces, scores and normalization come from the
    SentencePiece model in ``model_file``. Unigram models follow the SentencePiece encoder's rules.
    Other model types are treated as a ``tokenizers`` unigram vocabulary, so counts may differ from
    those of their native encoder.
    """
    return map_texts(
        docs,
        lambda texts: {"n_tokens": _load(model_file).count(texts)},
        "n_tokens long",
    )


class UnigramCounter:
    """Token counter that matches the unigram model of the ``tokenizers`` library.

    - Scores accumulate in float64. Ties between paths to the same position go to the path whose
      last piece starts earliest.
    - A character that is not itself a piece may be treated as unknown. With ``byte_fallback`` it
      counts as one token per UTF-8 byte; otherwise consecutive unknowns fuse into one token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, False))
        self._automaton.make_automaton()
        # A boundary that no piece spans lies on every path, so words can be counted independently.
        self._separators = "".join(
            separator
            for separator in " \n"
            if (byte_fallback or separator in scores)
            and not any(map(re.compile(rf"\S{separator}").search, scores))
        )
        self._memo = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = self._words(texts)
        return words.mapped(self._memo(words.vocabulary).to_numpy()).sums()

    def _words(self, texts: pa.Array) -> EncodedWords:
        normalized = pa.array(
            [self._normalize(text) for text in to_python_list(texts)], pa.large_string()
        )
        return split_before(normalized, self._separators)

    def _count_words(self, words: list[str]) -> pa.Array:
        self._admit_unknown(words)
        return pa.array([self._viterbi(word) for word in words], pa.int64())

    def _admit_unknown(self, words: list[str]) -> None:
        if unknown_chars := set("".join(words)) - self._characters:
            for char in unknown_chars:
                utf8_bytes = char.replace(" ", _SPACE_MARKER).encode()
                n_tokens = len(utf8_bytes) if self._byte_fallback else 1
                match = (1, self._unknown_score, n_tokens, not self._byte_fallback)
                self._automaton.add_word(char, match)
            self._automaton.make_automaton()
            self._characters |= unknown_chars

    def _viterbi(self, word: str) -> int:
        """Return the token count of the best segmentation of ``word``.

        Index ``i`` tracks the best path ending at character ``i``; index -1 is the initial state.
        """
        best = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best)
        ends_in_unk = [False] * len(best)
        # Matches with the same end arrive longest first, so a later one must score strictly higher.
        for end, (length, score, n_tokens, fuse_unk) in self._automaton.iter(word):
            prev = end - length
            path_score = best[prev] + score
            if path_score > best[end]:
                best[end] = path_score
                counts[end] = counts[prev] + (
                    0 if fuse_unk and ends_in_unk[prev] else n_tokens
                )
                ends_in_unk[end] = fuse_unk
        return counts[len(word) - 1]


class SentencePieceCounter(UnigramCounter):
    """Unigram counter that reproduces SentencePiece's rounding, which decides near ties.

    Scores accumulate in float32, so a word's segmentation depends on the cumulative score of the
    preceding text. Each distinct word is still segmented once and cached with a threshold: the
    score magnitude below which rounding cannot change its best path. Only occurrences that reach
    the threshold are recomputed, starting from the exact cumulative score at that position.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        super().__init__(scores, byte_fallback, normalize)
        self._unknown_score = float(np.float32(self._unknown_score))

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._words(texts)
        n_tokens, vocab_thresholds, vocab_scores = self._memo(
            words.vocabulary
        ).flatten()
        counts = words.mapped(n_tokens.to_numpy())
        thresholds = words.mapped(vocab_thresholds.to_numpy()).values
        piece_scores = RaggedArray.from_list(vocab_scores).take(words.codes.values)
        for pos, end in pairwise(counts.bounds.tolist()):
            pos, score = _find_next_uncertain_word(
                piece_scores, thresholds, pos, end, 0.0
            )
            while pos < end:
                word = words.vocabulary[words.codes.values[pos]].as_py()
                counts.values[pos], score = self._rounded_viterbi(word, score)
                pos, score = _find_next_uncertain_word(
                    piece_scores, thresholds, pos + 1, end, score
                )
        return counts.sums()

    def _count_words(self, words: list[str]) -> pa.Array:
        self._admit_unknown(words)
        return pa.array([self._best_way(word) for word in words], _SEGMENTATION_TYPE)

    def _best_way(self, word: str) -> tuple[int, float, list[float]]:
        """Run Viterbi in float64 and return the token count, score threshold and piece scores."""
        best = [-math.inf] * len(word) + [0.0]
        second_best = [-math.inf] * len(word)
        best_matches = [None] * len(word)
        for end, match in self._automaton.iter(word):
            path_score = best[end - match[0]] + match[1]
            if path_score > best[end]:
                second_best[end], best[end], best_matches[end] = (
                    best[end],
                    path_score,
                    match,
                )
            elif path_score > second_best[end]:
                second_best[end] = path_score
        end = len(word) - 1
        count = 0
        margin = math.inf
        piece_scores = []
        next_is_unk = False
        while end >= 0:
            length, score, n_tokens, fuse_unk = best_matches[end]
            count += 0 if fuse_unk and next_is_unk else n_tokens
            margin = min(margin, best[end] - second_best[end])
            piece_scores.append(score)
            end, next_is_unk = end - length, fuse_unk
        # The best path and any competing path are each rounded at most once per character.
        error_bound = 2 * len(word) * _FLOAT32_ROUNDING_ERROR
        max_safe_score = min(margin / error_bound, _MAX_SCORE) * (1 - error_bound)
        return count, max_safe_score - max(max(best), -min(best)), piece_scores[::-1]

    def _rounded_viterbi(self, word: str, initial_score: float) -> tuple[int, float]:
        """Run Viterbi in float32 from ``initial_score`` and return the token count and final score.

        Storing a score rounds it to float32. ``shifts`` holds the offset subtracted from all
        scores at each position.
        """
        best = array("f", [-math.inf]) * len(word) + array("f", [initial_score])
        shifts = array("f", [0.0]) * len(word)
        counts = array("q", [0]) * len(best)
        ends_in_unk = bytearray(len(best))
        prev = last_shift_pos = -1
        for end, (length, score, n_tokens, fuse_unk) in self._automaton.iter(word):
            last_prev, prev = prev, end - length
            if last_shift_pos > last_prev:
                for shift in shifts[last_prev + 1 : prev + 1]:
                    best[end] -= shift
            old_score = best[end]
            best[end] = max(old_score, best[prev] + score)
            if best[end] > old_score:
                counts[end] = counts[prev] + (
                    0 if fuse_unk and ends_in_unk[prev] else n_tokens
                )
                ends_in_unk[end] = fuse_unk
            # The single-character match is always the last one for this end position.
            if length == 1 and abs(best[end]) > _MAX_SCORE:
                shifts[end], best[end], last_shift_pos = best[end], 0.0, end
        return counts[len(word) - 1], best[len(word) - 1]


def _find_next_uncertain_word(
    piece_scores: RaggedArray, thresholds: np.ndarray, pos: int, end: int, score: float
) -> tuple[int, float]:
    """Find the first word from ``pos`` where the cumulative score magnitude reaches its threshold.

    Return its index, or ``end`` if there is none, and the cumulative score at that position.
    """
    while pos < end:
        bounds = piece_scores.bounds[pos : min(pos + _WORDS_PER_BATCH, end) + 1]
        addends = np.append(
            np.float32(score), piece_scores.values[bounds[0] : bounds[-1]]
        )
        scores = np.cumsum(addends, dtype=np.float32)[bounds - bounds[0]]
        uncertain = np.flatnonzero(
            np.abs(scores[:-1]) >= thresholds[pos : pos + len(bounds) - 1]
        )
        if len(uncertain):
            return pos + uncertain[0], scores[uncertain[0]]
        pos, score = pos + len(bounds) - 1, scores[-1]
    return end, score


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which no other model type supports."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


@lru_cache(maxsize=1)
def _load(model_file: str) -> UnigramCounter:
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in piece_ids
        if not any(check(piece_id) for check in reserved_checks)
    }
    counter_cls = SentencePieceCounter if _is_unigram(model) else UnigramCounter
    return counter_cls(
        scores,
        byte_fallback=any(map(model.is_byte, piece_ids)),
        normalize=lambda text: model.normalize(text).replace(_SPACE_MARKER, " "),
    )
