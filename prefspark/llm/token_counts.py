"""Token counts of a unigram tokenizer without making its tokens.

A unigram tokenizer splits each word into the pieces with the best total score. To count
them, an Aho-Corasick automaton enumerates the vocabulary's matches in a word and dynamic
programming carries only the best score and its number of pieces to each place. Ties go
the way the public ``tokenizers`` library breaks them: a later match must score strictly
higher, so of equal splits the one whose last piece begins earlier wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Memo

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The text pieces of a sentencepiece model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]


class UnigramCounter:
    """Counts the pieces of texts; a character without a piece counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score, 1))
        if vocabulary:
            self.automaton.make_automaton()
        self.singles = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.words = Memo(self._word)

    def _word(self, word: str) -> int:
        size = len(word)
        scores, counts = [-inf] * (size + 1), [0] * (size + 1)
        scores[0] = 0.0
        matches = self.automaton.iter(word) if len(self.automaton) else ()
        unknown = [k for k, c in enumerate(word) if c not in self.singles]
        if unknown:  # a character that is no piece can always stand alone, after all pieces that end with it
            alone = [(k, (1, self.unknown, len(word[k].encode("utf-8", "surrogatepass")))) for k in unknown]
            matches = sorted([*matches, *alone], key=lambda match: (match[0], -match[1][0]))
        for last, (length, own, pieces) in matches:
            begin, end = last + 1 - length, last + 1
            score = scores[begin] + own
            if score > scores[end]:
                scores[end], counts[end] = score, counts[begin] + pieces
        return counts[size]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; null and empty texts have none."""
        if not text:
            return 0
        chunks = text.replace(WORD_START, " ").split(" ")
        if not chunks[0]:
            del chunks[0]  # a leading blank is the first word's own mark
        return sum(map(self.words.__getitem__, map(WORD_START.__add__, chunks)))


def token_count_of(vocabulary: list[tuple[str, float]], spark, text: Column) -> Column:
    """Column with the number of tokens of a text column."""
    shared = spark.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    @F.pandas_udf("long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = UnigramCounter(shared.value)
        for texts in series:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) of every row of ``docs``. Null and empty texts have 0 tokens."""
    counted = token_count_of(read_vocabulary(tokenizer_path), docs.sparkSession, F.col("text"))
    return (docs.select(F.col(id_col), F.col(text_col).alias("text"))
            .select(F.col(id_col), counted.alias("n_tokens")))
