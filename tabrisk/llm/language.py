"""Language identification by known words first, character n-grams second.

A word seen in training scores each language by its log frequency there.
An unseen word is scored by its characters: from each position the longest
known n-gram counts, falling back to shorter and shorter ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.text import WordRows, letter_words

LONGEST = 4
UNDETERMINED = "und"
#: Words of a text whose scores are held side by side.
_WORDS_AT_ONCE = 50_000


def ngrams(word: str, n: int) -> list[str]:
    """The word's n-grams, its ends marked; one symbol for each position."""
    marked = f"<{word}>"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language, one row of ``logs`` for each word and each character n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray

    def word_scores(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.logs[known]
        marked, rows = f"<{word}>", []
        for i in range(len(marked)):
            for n in range(min(LONGEST, len(marked) - i), 0, -1):
                known = self.grams.get(marked[i:i + n])
                if known is not None:
                    rows.append(known)
                    break
        return self.logs[rows].sum(axis=0) / len(marked)

    def judge(self, text: str | None, known: WordRows) -> tuple[str, float]:
        """The likeliest language and its posterior share; ``known`` holds the scores of words seen before."""
        words = letter_words(text)
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), _WORDS_AT_ONCE):
            total += known.values(words[at:at + _WORDS_AT_ONCE]).sum(axis=0)
            known.trim()
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _counts(rows: DataFrame) -> DataFrame:
    """``lang``, ``kind`` (0: word, n: n-gram), ``term``, ``n`` over ``lang`` and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(lang, Counter()).update(letter_words(text))
            for lang, words in by_language.items():
                terms = Counter({(0, word): n for word, n in words.items()})
                for word, times in words.items():
                    for n in range(1, LONGEST + 1):
                        for gram in ngrams(word, n):
                            terms[n, gram] += times
                kinds, names = zip(*terms) if terms else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array(kinds, pa.int32()),
                     pa.array(names, pa.string()), pa.array(terms.values(), pa.int64())],
                    names=["lang", "kind", "term", "n"])

    counted = rows.mapInArrow(count, "lang string, kind int, term string, n long")
    return counted.groupBy("lang", "kind", "term").agg(F.sum("n").alias("n"))


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text",
                       lang: str = "lang", documents_per_language: int = 2_000) -> LanguageModel:
    """Learn from a repeatable sample of at most about ``documents_per_language`` rows.

    The sample bounds the model, which keeps every n-gram and every word seen twice.
    Rows without text or language teach nothing; an empty table gives a model
    without languages.
    """
    rows = labelled.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages
                           for x in (name, min(1.0, documents_per_language / sizes[name]))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    counts = _counts(rows.where(drawn)).where("n > 1 or kind > 0").toArrow()
    column = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    kinds, times = counts["kind"].to_numpy(), counts["n"].to_numpy()
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    tables: list[np.ndarray] = []
    for kind in range(LONGEST + 1):
        own = kinds == kind
        terms = counts["term"].filter(pa.array(own)).combine_chunks().dictionary_encode()
        table = np.zeros((len(terms.dictionary), len(languages)), np.float32)
        table[terms.indices.to_numpy(), column[own]] = times[own]
        totals = np.maximum(table.sum(axis=0, dtype=float), 1)
        first = sum(map(len, tables))
        (grams if kind else words).update(zip(terms.dictionary.to_pylist(), range(first, first + len(table))))
        tables.append(np.log((table + 0.5) / (totals + 0.5 * len(table))).astype(np.float32))
    return LanguageModel(languages, words, grams, np.concatenate(tables))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior share of that language.

    Only the text counts.  A text that is NULL or has no letter is ``und``
    with score 0, and so is every text under a model that learned nothing.  An empty
    table gives no rows.  Long texts are summed up part by part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = WordRows(model.word_scores, len(model.languages))
        for batch in batches:
            judged = [model.judge(body.as_py(), known) for body in batch.column(batch.num_columns - 1)]
            names, scores = zip(*judged) if judged else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    body = F.col(f"`{text}`").cast("string").alias("_body")
    return docs.select(*[f"`{c}`" for c in others], body).mapInArrow(
        predict, f"{fields}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text",
                    least_score: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose language stays undetermined or unsure, columns unchanged.

    Each row goes to Python once, text and all, and only the kept ones come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = WordRows(model.word_scores, len(model.languages))
        for batch in batches:
            judged = [model.judge(body.as_py(), known) for body in batch.column(at)]
            yield batch.filter(pa.array([name != UNDETERMINED and score >= least_score for name, score in judged], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
