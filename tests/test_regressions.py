"""Fits made together equal fits made one by one."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.operators.model import ModelSpec, fit_pipeline
from tabrisk.operators.regressions import fit_sets, modelling_sets, packed_rows, score_sets

SPEC = ModelSpec(numeric=("x", "k"), categorical=("c",), coded=("c_code",))


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(9)
    made = []
    for i in range(900):
        x, k, c = rng.gauss(50_000, 9000), rng.randint(0, 9), rng.choice("aab")
        good = rng.random() < 1 / (1 + np.exp(-((x - 50_000) / 6000 - 0.3 * k + (c == "b"))))
        made.append((i % 3, x if i % 50 else None, k, c if i % 40 else None, int(good)))
    made.append((0, 9_999_999.0, 5, "a", 0))  # far out, as mistyped incomes are
    return spark.createDataFrame(made, "part int, x double, k int, c string, label int")


def test_every_set_equals_its_own_fit(spark, rows):
    each = rows.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn("is_train", F.expr("set != part"))
    table = modelling_sets(each, SPEC)
    fits = fit_sets(table, [0.01, 0.2])
    assert [(f.set, f.reg_param) for f in fits] == [(s, r) for s in range(3) for r in (0.01, 0.2)]
    for fit in fits:
        alone = fit_pipeline(rows.where(F.col("part") != fit.set), SPEC.with_params(reg_param=fit.reg_param)).stages
        weights = fit.weights(100)
        assert weights[:-1] * fit.deviations == pytest.approx(alone[-1].coefficients.toArray(), abs=1e-5)
        assert weights[-1] == pytest.approx(alone[-1].intercept, abs=1e-5)
        assert len(fit.path) < 20
    scored = score_sets(table, [(i, f.set, f.weights(100)) for i, f in enumerate(fits)], ["label"])
    assert scored.count() == 2 * table.where("not is_train").count()
    assert scored.where("prob_good between 0 and 1").count() == scored.count()


def test_a_set_with_one_label_predicts_it(spark, rows):
    each = rows.withColumns({"set": F.lit(4), "is_train": F.expr("label = 1")})
    table = modelling_sets(each, SPEC)
    fit, = fit_sets(table, [0.01])
    assert score_sets(table, [(0, 4, fit.weights(9))]).where("prob_good < 0.999").count() == 0


def test_rows_of_one_set_lie_together(spark, rows):
    each = rows.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn("is_train", F.expr("set != part"))
    parts: dict[int, list] = {}
    for row in modelling_sets(each, SPEC).select("set", F.spark_partition_id().alias("at")).collect():
        parts.setdefault(row.at, []).append(row.set)
    assert all(sets == sorted(sets) for sets in parts.values())


def test_steps_read_packed_rows(spark, rows):
    each = rows.withColumn("set", F.explode(F.sequence(F.lit(0), F.lit(2)))).withColumn("is_train", F.expr("set != part"))
    training = modelling_sets(each, SPEC).where("is_train").select("set", "label", "x").coalesce(1)
    blocks = packed_rows(training, {s: np.array([2.0, 1.0, 0.0]) for s in range(3)}).collect()
    assert len(blocks) < training.count() / 20
    found = sorted((b["set"], *row) for b in blocks for row in np.frombuffer(b["block"]).reshape(-1, 5).tolist())
    # An input that never varies counts as 0; then come the intercept's 1 and the label.
    assert found == sorted((r.set, r.x[0] / 2, r.x[1], 0.0, 1.0, float(r.label)) for r in training.collect())
