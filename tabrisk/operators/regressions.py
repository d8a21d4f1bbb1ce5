"""Many regularised logistic regressions fitted together.

Cross-validation and back-tests fit the same model over and over on sets of
rows that overlap.  Here all fits advance together: one scan of the rows sums
the gradient and the second derivatives of every fit, which take a Newton step
each.  Steps converge in fewer than ten scans, however many fits there are.  Only
the sums, some fifty numbers for each fit, reach the driver.

The optimum is that of ``operators.model``: mean log loss plus half the
regularisation times the squared weights, per standard deviation of each input,
with a free intercept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.derive import is_missing
from tabrisk.operators.codes import category_codes, with_codes
from tabrisk.operators.model import ModelSpec
from tabrisk.session import stored

#: A fit has converged when no weight moves by more than this.
TOLERANCE = 1e-10

#: Rows in a packed block.  Spark hands 10,000 blocks to Python at once, some 50 MB with eight inputs.
BLOCK_ROWS = 64
#: Blocks multiplied together, few enough to stay in the processor's cache.
BLOCKS_AT_ONCE = 64


def modelling_sets(rows: DataFrame, spec: ModelSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Rows made ready for ``fit_sets`` and ``score_sets``, and stored.

    ``rows`` has one row for every set (``set``, an int) that a record belongs to, with
    ``is_train`` true where the set learns from it and false where it is tested.
    Codes are learned per set from its training rows.  Then rows with a missing
    numeric input go, as the model drops them.  Returns ``set``, ``is_train``, the label,
    ``keep`` and ``x``, the inputs in model order.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    codes = stored(category_codes(rows.where("is_train"), spec.categorical, ["set"]))
    coded = with_codes(rows, codes, dict(zip(spec.categorical, spec.coded)), ["set"])
    for column in spec.numeric:
        coded = coded.where(~is_missing(column, types[column]))
    inputs = F.array(*[F.col(c).cast("double") for c in spec.features])
    # A set without training rows has no codes and no model.  Rows of one set lie together, so that
    # each step of a fit handles thousands at once.
    return stored(coded.where(F.col(spec.coded[0]).isNotNull()).select(
        "set", "is_train", F.col(spec.label).cast("int").alias(spec.label), *keep, inputs.alias("x"))
        .sortWithinPartitions("set"))


@dataclass
class SetFit:
    """One fit: the weights of the raw inputs and, last, the intercept, after each step."""

    set: int
    reg_param: float
    deviations: np.ndarray
    path: list[np.ndarray] = field(default_factory=list)

    def weights(self, steps: int) -> np.ndarray:
        """The weights after at most ``steps`` steps."""
        found = self.path[min(steps, len(self.path) - 1)].copy()
        found[:-1] = np.divide(found[:-1], self.deviations, out=np.zeros(len(found) - 1), where=self.deviations > 0)
        return found


def set_sizes(table: DataFrame, label: str = "label") -> DataFrame:
    """Per set: training rows, how many of them have label 1, and each input's deviation among them."""
    width = len(table.select("x").first()["x"]) if table.head(1) else 0
    return table.where("is_train").groupBy("set").agg(
        F.count("*").alias("n"), F.sum(label).alias("positives"),
        F.array(*[F.coalesce(F.stddev_samp(F.col("x")[i]), F.lit(0.0)) for i in range(width)]).alias("deviations"))


def fit_sets(table: DataFrame, reg_params: Sequence[float], max_steps: int = 100, label: str = "label") -> list[SetFit]:
    """Fit every set of a ``modelling_sets`` table with every regularisation.

    A set whose training rows have one label only gets weights of 0 and an
    intercept that predicts that label.
    """
    sizes = {row["set"]: row for row in set_sizes(table, label).collect()}
    fits = [SetFit(s, reg, np.array(row["deviations"])) for s, row in sorted(sizes.items()) for reg in reg_params]
    width = len(fits[0].deviations) + 1 if fits else 0
    upper = np.triu_indices(width)
    points, losses, running = {}, {}, set()
    for i, fit in enumerate(fits):
        row, start = sizes[fit.set], np.zeros(width)
        if row["positives"] in (0, row["n"]):
            start[-1] = 40.0 if row["positives"] else -40.0
        else:
            points[i], losses[i] = start, np.inf
            running.add(i)
        fit.path.append(start)

    learning = {fits[i].set: fits[i].deviations for i in running}
    blocks = packed_rows(table.where("is_train").select("set", label, "x"), learning) if running else None
    passes = 0
    while running and passes < max_steps:
        passes += 1
        found = _derivatives(blocks, [(i, fits[i].set, points[i]) for i in sorted(running)])
        for i, (loss, gradient, triangle) in found.items():
            fit, n, here = fits[i], sizes[fits[i].set]["n"], points[i]
            penalty = np.append(np.full(width - 1, fit.reg_param), 0.0)
            loss = loss / n + (penalty * here * here).sum() / 2
            if loss > losses[i] * (1 + 1e-12):  # a step too far
                points[i] = (here + fit.path[-1]) / 2
                continue
            curvature = np.zeros((width, width))
            curvature[upper] = triangle
            curvature = (curvature + np.triu(curvature, 1).T) / n + np.diag(penalty)
            step = np.linalg.lstsq(curvature, gradient / n - penalty * here, rcond=None)[0]
            losses[i], points[i] = loss, here + step
            if passes > 1:
                fit.path.append(here)
            if np.abs(step).max() < TOLERANCE:
                fit.path.append(points[i])
                running.discard(i)
    for i in running:
        fits[i].path.append(points[i])
    return fits


def packed_rows(training: DataFrame, deviations: dict[int, np.ndarray]) -> DataFrame:
    """The training rows packed and stored, ``BLOCK_ROWS`` of one set to a block.

    A block is a matrix of doubles: the inputs per deviation, 1 for the intercept, and the label.
    Each step then reads a few large values instead of every number by itself.
    """
    label = training.columns[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, raw = batch["set"].to_numpy(), batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            labels, owners, blocks = batch[label].to_numpy(), [], []
            for own in np.unique(sets).tolist():
                rows, scale = sets == own, deviations[own]
                packed = np.ones((np.count_nonzero(rows), len(scale) + 2))
                packed[:, :-2] = np.divide(raw[rows], scale, out=np.zeros((len(packed), len(scale))), where=scale > 0)
                packed[:, -1] = labels[rows]
                cut = [packed[at:at + BLOCK_ROWS].tobytes() for at in range(0, len(packed), BLOCK_ROWS)]
                owners += [own] * len(cut)
                blocks += cut
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int32()), pa.array(blocks, pa.binary())], names=["set", "block"])

    return stored(training.where(F.col("set").isin(list(deviations))).mapInArrow(pack, "set int, block binary"))


def _derivatives(blocks: DataFrame, at: list[tuple[int, int, np.ndarray]]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Summed loss, gradient and upper triangle of second derivatives of each fit at its point, in one scan.

    ``at`` holds (fit, set, point).
    """
    width = len(at[0][2])
    upper = np.triu_indices(width)
    by_set: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, own, point in at:
        by_set.setdefault(own, []).append((i, point))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {i: np.zeros(1 + width + len(upper[0])) for i, *_ in at}
        for batch in batches:
            sets = batch["set"].to_numpy()
            for own in np.unique(sets).tolist():
                points = np.array([point for _, point in by_set[own]]).T
                packed = batch["block"].filter(pa.array(sets == own)).to_pylist()
                for first in range(0, len(packed), BLOCKS_AT_ONCE):
                    rows = np.frombuffer(b"".join(packed[first:first + BLOCKS_AT_ONCE])).reshape(-1, width + 1)
                    inputs, good = np.ascontiguousarray(rows[:, :-1]), rows[:, -1:]
                    margins = inputs @ points
                    small = np.exp(-np.abs(margins))
                    shares = np.where(margins > 0, 1.0, small) / (1 + small)
                    losses = (np.log1p(small) + np.maximum(margins, 0) - good * margins).sum(axis=0)
                    gradients, curvatures = inputs.T @ (good - shares), shares * (1 - shares)
                    for k, (i, _) in enumerate(by_set[own]):
                        sums[i][0] += losses[k]
                        sums[i][1:width + 1] += gradients[:, k]
                        sums[i][width + 1:] += (inputs.T @ (inputs * curvatures[:, k:k + 1]))[upper]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
            names=["fit", "sums"])

    parts = blocks.where(F.col("set").isin(list(by_set))).mapInArrow(add_up, "fit int, sums array<double>")
    totals = parts.groupBy("fit").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(1 + width + len(upper[0]))]).alias("sums"))
    found = {row["fit"]: np.array(row["sums"]) for row in totals.collect()}
    return {i: (sums[0], sums[1:width + 1], sums[width + 1:]) for i, sums in found.items()}


def score_sets(table: DataFrame, models: Sequence[tuple[int, int, np.ndarray]], keep: Sequence[str] = ()) -> DataFrame:
    """Score the test rows of every set with its models: ``model``, ``set``, ``keep`` and ``prob_good``.

    ``models`` holds (number, set, weights with the intercept last), a row each.
    """
    given = table.sparkSession.createDataFrame(
        [(number, s, weights[:-1].tolist(), float(weights[-1])) for number, s, weights in models],
        "model int, set int, weights array<double>, intercept double")
    width = len(models[0][2]) - 1 if models else 0
    margin = sum((F.col("x")[i] * F.col("weights")[i] for i in range(width)), F.col("intercept"))
    return table.where("not is_train").join(F.broadcast(given), "set").select(
        "model", "set", *keep, (1 / (1 + F.exp(-margin))).alias("prob_good"))
