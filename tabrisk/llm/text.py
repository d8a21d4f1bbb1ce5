"""Text helpers that several operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; a word is a run of anything else.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_LETTERS = re.compile(r"[^\W\d_]+")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(whole_text(column), F.lit(WORD)).cast("long")


def small_or_shuffled(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` for a join: sent to every executor if there are at most ``most``, else as they are."""
    return F.broadcast(rows) if rows.count() <= most else rows


def fold_of(id_column: str = "doc_id", folds: int = 4) -> Column:
    """A repeatable fold 0 .. folds-1 from the identifier alone; NULL ids are in fold 0."""
    text_id = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text_id.cast("binary")) % folds


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _LETTERS.findall(text.lower()) if text else []


class WordRows(dict):
    """Word -> row number in ``table``, filled as words are first seen.

    Most words of a corpus repeat, so a costly per-word value is worked out
    once and documents become integer arrays.  ``trim`` empties the table
    once it holds ``limit`` words, which bounds memory and changes no value.
    """

    def __init__(self, value: Callable[[str], Iterable[float]], width: int, limit: int = 300_000):
        super().__init__()
        self._value, self._limit = value, limit
        self.table = np.zeros((1024, width))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self._value(word)
        self[word] = row
        return row

    def values(self, words: list[str]) -> np.ndarray:
        """The words' values, one row each."""
        rows = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return self.table[rows]

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()
