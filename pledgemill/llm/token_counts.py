"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds the vocabulary matches in a word. The Viterbi recursion tracks
only the best score and its token count at each position, so no backtracking is needed.
"""

import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pledgemill.llm.expressions import with_struct_fields
from pledgemill.llm.pieces import PieceCache
from pledgemill.llm.texts import Texts
from pledgemill.llm.workers import make_text_udf

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of the best unigram segmentation of each full `text`.

    `model_file` is the path to a SentencePiece model on the driver; its normaliser, pieces and
    scores are used. Other model types are also treated as unigram vocabularies, so their native
    algorithm may segment the text differently.

    Counting follows the tokenizer's rules. Ties between paths go to the one whose last piece
    starts first. An unknown character counts as one token per UTF-8 byte if the model has byte
    fallback; otherwise a run of them is one token. Scores are summed in double precision.

    Null or empty text has 0 tokens. Rows are counted independently, including duplicates, and
    only `text` is read. Empty input yields empty output. No shuffle is required.
    """
    spark = docs.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(
        UnigramCounter(Path(model_file).read_bytes())
    )
    count_udf = make_text_udf(
        spark,
        lambda texts: {"n_tokens": broadcast_counter.value.count(texts)},
        "n_tokens bigint",
    )
    return with_struct_fields(docs, count_udf(F.col("text")))


class UnigramCounter:
    """A broadcastable token counter. Each worker lazily builds its own automaton and cache."""

    def __init__(self, model: bytes):
        self._model = model

    def count(self, texts: Texts) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [self._processor.normalize(text) for text in texts]
        normalized_batch = Texts.of(pa.array(normalized, pa.large_binary()))
        split_mask = np.zeros(len(normalized_batch.data), bool)
        if not self._lattice.spans_words:
            split_mask[_find_word_starts(normalized_batch)] = True
        words = normalized_batch.cut(split_mask)
        return words.totals(np.frombuffer(self._cache.apply(words).data, "<i8"))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _lattice(self) -> "Lattice":
        model = self._processor
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return Lattice(scores, byte_fallback=any(map(model.is_byte, ids)))

    @cached_property
    def _cache(self) -> PieceCache:
        count = self._lattice.count
        return PieceCache(lambda word: count(word.decode()).to_bytes(8, "little"))


class Lattice:
    """A count-only Viterbi search over a vocabulary of scored pieces."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self.spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        )
        self._byte_fallback = byte_fallback
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of pieces on the best path through a normalised text."""
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_end = -1
        for last_index, match in self._matches(text):
            length, score = match
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                if match is not self._unknown:
                    n_pieces = 1
                elif self._byte_fallback:
                    n_pieces = len(text[last_index].encode())
                else:
                    n_pieces = int(unknown_end != last_index)
                    unknown_end = end
                best_scores[end], counts[end] = score, counts[end - length] + n_pieces
        return counts[-1]

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """Yield matches by end position, then longest first. This order determines tie-breaking."""
        matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return matches
        unknown_matches = [
            (i, self._unknown) for i, c in enumerate(text) if c not in self._characters
        ]
        return iter(sorted([*matches, *unknown_matches], key=lambda match: match[0]))


def _find_word_starts(texts: Texts) -> np.ndarray:
    """Return the starting byte offset of each run of word boundary markers."""
    data = np.frombuffer(texts.data, np.uint8)
    marker = WORD_BOUNDARY_MARKER.encode()
    positions = np.flatnonzero(data == marker[0])
    positions = positions[
        (data[positions + 1] == marker[1]) & (data[positions + 2] == marker[2])
    ]
    return positions[np.diff(positions, prepend=0) != len(marker)]
