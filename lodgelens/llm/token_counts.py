"""Token counting for a unigram tokenizer, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. The Viterbi
recurrence consumes those matches and tracks only the best score and its token count, so no lattice or
backtracking is needed. Document text is not shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from lodgelens.functions.columns import quoted_col
from lodgelens.llm.workers import apply_text_udf

# SentencePiece's word-start marker, and the penalty it subtracts from the lowest piece score for unknown characters.
WORD_START_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte. Otherwise,
    consecutive out-of-vocabulary characters count as a single unknown token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load pieces and scores from a SentencePiece model file. Special token strings are treated as plain text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, piece_ids)))


class TokenCounter(dict):
    """A bounded cache of per-word token counts, computed on demand."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        # In a typical vocabulary no piece crosses the first space after a word, so words can be counted independently.
        spans_words = any(
            WORD_START_MARKER in piece.lstrip(WORD_START_MARKER)
            for piece in vocabulary.scores
        )
        self._word_border = re.compile(
            "(?!)"
            if spans_words or WORD_START_MARKER not in self._alphabet
            else " (?<=[^ ] )"
        )
        # The recurrence looks back no further than the longest piece, so a ring buffer handles words of any length.
        self._best = [None] * (max(map(len, vocabulary.scores)) + 1)

    def count(self, text: bytes) -> int:
        """Count the tokens in UTF-8 text, with `WORD_START_MARKER` prepended and substituted for each space."""
        words = (
            self._word_border.split(
                text.decode(errors="replace").replace(WORD_START_MARKER, " ")
            )
            if text
            else ()
        )
        return sum(map(self.__getitem__, words))

    def __missing__(self, word: str) -> int:
        num_tokens = self._viterbi(
            WORD_START_MARKER + word.replace(" ", WORD_START_MARKER)
        )
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= WORD_CACHE_SIZE:
                self.clear()
            self[word] = num_tokens
        return num_tokens

    def _viterbi(self, word: str) -> int:
        best_states = self._best
        buffer_size = len(self._best)
        best_states[-1] = (0.0, 0, False)
        last_end, best_score = -1, 0.0
        for end, (length, score, num_tokens) in self._candidates(word):
            prefix_score, prefix_tokens, in_unknown_run = best_states[
                (end - length) % buffer_size
            ]
            score += prefix_score
            # Match the tokenizer's tie-breaking: longer pieces come first and only a strictly higher score wins.
            if end != last_end or score > best_score:
                last_end, best_score = end, score
                best_states[end % buffer_size] = (
                    score,
                    prefix_tokens + (num_tokens or not in_unknown_run),
                    not num_tokens,
                )
        return best_states[last_end % buffer_size][1]

    def _candidates(self, word: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return pieces as (end index, (length, score, token count)). A count of 0 marks part of an unknown run."""
        pieces = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return pieces
        unknown_pieces = (
            (
                position,
                (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._byte_fallback else 0,
                ),
            )
            for position, character in enumerate(word)
            if character not in self._alphabet
        )
        return heapq.merge(pieces, unknown_pieces, key=itemgetter(0))


def with_token_count(
    docs: DataFrame, vocabulary: UnigramVocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the highest-scoring segmentation of the full text.

    At each position, ties are broken in favour of the longest final piece, as in SentencePiece and the
    `tokenizers` library. Scores are summed in double precision, as in `tokenizers`. No Unicode normalisation
    is applied.

    Null or empty text has 0 tokens, and a malformed byte counts as U+FFFD. All rows are preserved, including
    duplicates, and empty input returns an empty DataFrame. An existing `n_tokens` column is overwritten.
    """
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            quoted_col(text), "bigint", lambda: TokenCounter(vocabulary).count
        ),
    )
