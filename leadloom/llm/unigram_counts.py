"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. The Viterbi pass over those
matches keeps only the best score and token count at each position, so it needs no lattice or
backtracking. The counts match the ``tokenizers`` library's Unigram model with the Metaspace
pre-tokenizer, including tie-breaking and unknown characters.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from leadloom.llm.columns import null_to_empty
from leadloom.llm.tasks import map_partitions

WORD_BOUNDARY_MARKER = "\u2581"
# Unigram tokenizers score an out-of-vocabulary character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
WORD_CACHE_SIZE = 2**19
MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and scores. With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte.

    Special tokens are excluded, so their literal strings are treated as ordinary text.
    """

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_file(cls, path: str) -> UnigramVocabulary:
        """The pieces and scores of a SentencePiece ``.model`` file, or of a Unigram ``tokenizer.json``.

        Any SentencePiece file will do, but only one that was trained as a unigram model cuts texts this way
        itself. The file's normalizer is not applied.
        """
        if path.endswith(".json"):
            return cls._from_json(json.loads(Path(path).read_text(encoding="utf-8")))
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        ]
        return cls(
            dict(zip(model.id_to_piece(normal_ids), model.get_score(normal_ids))),
            any(map(model.is_byte, ids)),
        )

    @classmethod
    def _from_json(cls, tokenizer: dict) -> UnigramVocabulary:
        model = tokenizer["model"]
        if model["type"] != "Unigram":
            raise ValueError(f"A {model['type']} tokenizer has no piece scores")
        reserved = {token["content"] for token in tokenizer["added_tokens"]} | {
            f"<0x{n:02X}>" for n in range(256)
        }
        pieces = [
            entry
            for piece_id, entry in enumerate(model["vocab"])
            if piece_id != model["unk_id"]
        ]
        return cls(
            {piece: score for piece, score in pieces if piece not in reserved},
            bool(model.get("byte_fallback")),
        )


class UnigramCounter:
    """A per-task token counter with an LRU cache of per-word counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._matcher = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._characters = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._unknown = (1, min(vocabulary.scores.values()) - UNKNOWN_PENALTY)
        self._byte_fallback = vocabulary.byte_fallback
        self._remembered = lru_cache(WORD_CACHE_SIZE)(self._count_word)

    def count(self, text: str) -> int:
        """Count the tokens in ``text``. A new word begins at the start of the text and at every space."""
        if not text:
            return 0
        words = text.replace(WORD_BOUNDARY_MARKER, " ").removeprefix(" ").split(" ")
        if max(map(len, words)) <= MAX_CACHED_WORD_LENGTH:
            return sum(map(self._remembered, words))
        return sum(
            (
                self._remembered(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else self._count_word(word)
            )
            for word in words
        )

    def _count_word(self, word: str) -> int:
        word = WORD_BOUNDARY_MARKER + word
        matches = self._matcher.iter(word)
        unknown = self._unknown
        if not self._characters.issuperset(word):
            unknown_matches = [
                (i, unknown)
                for i, character in enumerate(word)
                if character not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_run_end = None
        # Matches are ordered by end position, longest first, so ties go to the longest final piece.
        for last_index, match in matches:
            length, score = match
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                if match is not unknown:
                    token_counts[end] = token_counts[end - length] + 1
                elif self._byte_fallback:
                    token_counts[end] = token_counts[last_index] + len(
                        word[last_index].encode()
                    )
                else:
                    # Consecutive unknown characters count as a single token.
                    token_counts[end] = token_counts[last_index] + (
                        unknown_run_end != last_index
                    )
                    unknown_run_end = end
        return token_counts[-1]


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and ``n_tokens`` for each document's full text, in one pass without a shuffle.

    Null or empty text has zero tokens. Rows are counted independently, regardless of id or duplicates.
    Other columns are ignored, and empty input produces an empty DataFrame.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_tokens(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = UnigramCounter(broadcast_vocabulary.value)
        return ((doc_id, len(text), counter.count(text)) for doc_id, text in rows)

    text_df = documents.select("doc_id", null_to_empty("text").alias("text"))
    return map_partitions(
        text_df, count_partition_tokens, "doc_id long, n_chars long, n_tokens long"
    )
