"""Find toxic passages by maximum-scoring segments and score documents by them.

Every word has a log-odds score: how much likelier it is in toxic than in
other training texts, with a Dirichlet prior from all of them, so rare words
stay near zero.  A word too rare to score takes the score of its longest known
beginning, which covers inflected forms.  One linear scan finds all
maximal segments; what chance alone would reach in a text of that length
follows an extreme-value law, and only the excess over it counts as evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.text import WordRows, letter_words

#: Lengths of the word beginnings that stand in for rare words.
STEMS = (7, 6, 5, 4)


def terms_of(word: str) -> list[str]:
    """The word and its beginnings (marked ``*``), longest first."""
    return [word, *[f"{word[:n]}*" for n in STEMS if n <= len(word)]]


def maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a sequence, in linear time.

    They are disjoint, and no segment can be extended or cut to score more.
    """
    # start, end, total before it, total at its end, and the last earlier segment with a lower total before it
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left, at = i, before, len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= left:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            joined, (start, _, left, _, at) = at, found[at]
            del found[joined:]
        found.append((start, i + 1, left, total, at))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Term scores, the extreme-value law of chance segments and the calibration."""

    terms: dict[str, float] = field(default_factory=dict)
    other: float = -0.1  # score of words without evidence
    decay: float = 1.0  # lambda and K of the law: P(best chance segment >= s) = 1 - exp(-K n e^(-lambda s))
    scale: float = 1.0
    intercept: float = -2.0
    slope: float = 0.0

    def word_score(self, word: str) -> tuple[float]:
        return (next((self.terms[t] for t in terms_of(word) if t in self.terms), self.other),)

    def evidence(self, scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed excess of the significant segments over chance, and those segments."""
        if not len(scores) or scores.max() <= 0:
            return 0.0, []
        chance = math.log(max(1.0, self.scale * len(scores)))
        segments = [(a, b, self.decay * s - chance) for a, b, s in maximal_segments(scores.tolist())]
        segments = [segment for segment in segments if segment[2] > 0]
        return sum(s for _, _, s in segments), segments

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * math.log1p(evidence)))))


def _term_counts(rows: DataFrame) -> DataFrame:
    """Per term, how many toxic and other documents hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                seen[toxic].update({term for word in set(letter_words(text)) for term in terms_of(word)})
            terms = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *[pa.array([c[t] for t in terms], pa.int64()) for c in seen]],
                names=["term", "clean", "toxic"])

    counted = rows.mapInArrow(count, "term string, clean long, toxic long")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _chance_law(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * e^(x * score)) = 1, by bisection."""
    low, high = 1e-6, 1.0
    while (shares * np.exp(high * scores)).sum() < 1 and high < 50:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (shares * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high


def _logistic(points: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly regularised logistic fit to grouped outcomes."""
    design, beta = np.stack([np.ones_like(points), points], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (positives - totals * p) - 0.01 * beta
        hessian = design.T @ (design * (totals * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def fit_toxicity_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                       documents: int = 20_000, prior: float = 5.0, least_z: float = 4.0) -> ToxicityModel:
    """Learn from a repeatable sample of at most about ``documents`` labelled rows.

    Half of the sample scores the terms, the other half calibrates, so that
    words the model merely memorised carry no weight.  The sample bounds the
    number of terms.  Rows without a label teach nothing; without toxic examples, or
    without rows, every text scores low.
    """
    rows = labelled.select(F.col(key).alias("id"), F.col(toxic).cast("int").alias("toxic"),
                           F.coalesce(F.col(text), F.lit("")).alias("text")).where("toxic in (0, 1)")
    total = rows.count()
    if not total:
        return ToxicityModel()
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / F.lit(1_000_003 * min(1.0, documents / total))
    learning, checking = rows.where(place < 0.6), rows.where((place >= 0.6) & (place < 1))
    sizes = {row["toxic"]: row["count"] for row in learning.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(intercept=4.0 if n_toxic else -4.0)

    # Log-odds of toxic against clean with `prior` documents' worth of the overall rate, for the
    # terms whose lean to toxic texts a likelihood-ratio test finds no accident.
    counts = _term_counts(learning).withColumn("both", F.col("toxic") + F.col("clean")).where("both >= 5")
    rate = F.col("both") / F.lit(float(n_toxic + n_clean))
    hot, cold = F.col("toxic") + prior * rate, F.col("clean") + prior * rate
    odds = F.log(hot / (n_toxic + prior - hot)) - F.log(cold / (n_clean + prior - cold))
    share = n_toxic / (n_toxic + n_clean)

    def deviance(seen: str, expected: float) -> Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (F.col("both") * expected))).otherwise(0.0)

    scored = (
        counts.where(F.col("toxic") > F.col("both") * share)
        .select("term", odds.alias("odds"),
                F.sqrt(2 * (deviance("toxic", share) + deviance("clean", 1 - share))).alias("z"))
        .where(F.col("z") >= least_z).select("term", "odds").collect()
    )
    model = ToxicityModel({row["term"]: row["odds"] for row in scored})
    histogram = _evidence_counts(checking, model, "score")
    scores, shares = histogram[:, 0], histogram[:, 1] / max(1.0, histogram[:, 1].sum())
    if (scores > 0).any() and (scores * shares).sum() < 0:
        model.decay = _chance_law(scores, shares)
    model.scale = float(shares[scores > 0].sum())

    outcomes = _evidence_counts(checking, model, "evidence")
    if len(outcomes):
        model.intercept, model.slope = _logistic(np.log1p(outcomes[:, 0]), outcomes[:, 2], outcomes[:, 1:].sum(axis=1))
    return model


def _evidence_counts(rows: DataFrame, model: ToxicityModel, kind: str) -> np.ndarray:
    """Rows of (value, clean, toxic): counts of word scores or document evidence, rounded to 0.1."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = WordRows(model.word_score, 1)
        for batch in batches:
            counts = Counter()
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                scores = known.values(letter_words(text))[:, 0]
                if kind == "score":
                    values, times = np.unique(np.round(scores, 1), return_counts=True)
                    counts.update({(float(v), toxic): int(n) for v, n in zip(values, times)})
                else:
                    counts[round(model.evidence(scores)[0], 1), toxic] += 1
                known.trim()
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in counts], pa.float64()), pa.array([t for _, t in counts], pa.int32()),
                 pa.array(counts.values(), pa.int64())], names=["value", "toxic", "n"])

    measured = rows.select("toxic", "text").mapInArrow(measure, "value double, toxic int, n long")
    grid = measured.groupBy("value").agg(
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)))
    return np.array([tuple(row) for row in grid.collect()], float).reshape(-1, 3)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``score`` (0 to 1, higher is likelier toxic) and the toxic ``passages``.

    A passage is (start, end, excess): word positions and how far its score
    exceeds chance.  NULL and empty texts score as texts without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("excess", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = WordRows(model.word_score, 1)
        for batch in batches:
            scores, passages = [], []
            for body in batch.column(1):
                evidence, segments = model.evidence(known.values(letter_words(body.as_py()))[:, 0])
                scores.append(model.probability(evidence))
                passages.append([dict(zip(("start", "end", "excess"), s)) for s in segments])
                known.trim()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                names=[key, "score", "passages"])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(
        score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double, "
               "passages array<struct<start: int, end: int, excess: double>>")
