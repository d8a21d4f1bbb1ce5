"""The credit pipeline on small made-up tables."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tabrisk.operators.codes import category_codes
from tabrisk.operators.model import (
    ModelSpec,
    assembled_features,
    coefficient_table,
    feature_importance,
    fit_pipeline,
    scale_factor_table,
    score,
)
from tabrisk.sources.models import model_load, model_save

SPEC = ModelSpec(numeric=("x", "k"), categorical=("c",), coded=("c_code",))


@pytest.fixture
def small(spark):
    rows = [
        (1.0, 5, "z", 1), (3.0, 5, "z", 0), (8.0, 5, "z", 1), (2.0, 5, "b", 0),
        (5.0, 5, "b", 1), (4.0, 5, "a", 0), (6.0, 5, "a", 1), (7.0, 5, None, 0),
        (None, 5, "z", 1), (float("nan"), 5, "z", 0),
    ]
    return spark.createDataFrame(rows, "x double, k int, c string, label int")


def test_codes_drop_and_scale(spark, small):
    model = fit_pipeline(small, SPEC)
    codes = {r.category: (r.code, r["count"]) for r in category_codes(small, ["c"]).collect()}
    assert codes == {"z": (0.0, 5), "a": (1.0, 2), "b": (2.0, 2), None: (3.0, 1)}
    feats = assembled_features(model, small, keep=("label",)).collect()
    assert len(feats) == 8  # NULL and NaN rows are dropped
    unseen = spark.createDataFrame([(1.0, 5, "never", 1)], "x double, k int, c string, label int")
    assert assembled_features(model, unseen).first().features[2] == 3.0
    scales = {r.feature: r for r in scale_factor_table(spark, model, SPEC).collect()}
    assert scales["k"].std == 0.0 and scales["k"].scale == 0.0
    xs = [1.0, 3.0, 8.0, 2.0, 5.0, 4.0, 6.0, 7.0]
    mean = sum(xs) / 8
    sd = (sum((v - mean) ** 2 for v in xs) / 7) ** 0.5
    assert scales["x"].std == pytest.approx(sd)


def test_scores_save_load_and_rank(spark, small, scratch):
    model = fit_pipeline(small, SPEC)
    scored = score(model, small, keep=("label",))
    rows = scored.collect()
    for r in rows:
        assert r.prob_good == pytest.approx(1 / (1 + 2.718281828459045 ** (-r.margin)))
        assert r.prediction == (1.0 if r.prob_good > 0.5 else 0.0)
    path = f"{scratch}/model"
    model_save(model, path)
    with pytest.raises(Exception):
        model_save(model, path)  # an existing model is kept unless replacing is asked for
    model_save(model, path, overwrite=True)
    again = score(model_load(path), small, keep=("label",)).collect()
    assert [(r.prob_good, r.prediction) for r in again] == [(r.prob_good, r.prediction) for r in rows]
    coefs = coefficient_table(spark, model, SPEC)
    ranked = feature_importance(coefs).collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3]
    assert abs(ranked[0].coefficient) >= abs(ranked[1].coefficient) >= abs(ranked[2].coefficient)
    assert coefs.where(F.col("feature") == "intercept").first().direction is None


def test_objective_gradient_vanishes(spark):
    """The fit minimises mean log loss + reg/2 * sum of squared per-deviation weights."""
    import random

    rng = random.Random(5)
    rows = []
    for _ in range(400):
        x, k = rng.gauss(0, 2), rng.randint(0, 9)
        p = 1 / (1 + 2.718281828459045 ** -(0.8 * x - 0.3 * k + 1))
        rows.append((x, k, rng.choice(["a", "b"]), 1 if rng.random() < p else 0))
    df = spark.createDataFrame(rows, "x double, k int, c string, label int")
    spec = SPEC.with_params(reg_param=0.05)
    model = fit_pipeline(df, spec)
    lr = model.stages[-1]
    w = list(lr.coefficients.toArray())
    b = lr.intercept
    scaled = assembled_features(model, df, keep=("label",), scaled=True).collect()
    n = len(scaled)
    grad = [0.0] * len(w)
    gb = 0.0
    for r in scaled:
        m = b + sum(wi * xi for wi, xi in zip(w, r.features))
        res = 1 / (1 + 2.718281828459045 ** (-m)) - r.label
        gb += res / n
        for j, xj in enumerate(r.features):
            grad[j] += res * xj / n
    grad = [g + 0.05 * wj for g, wj in zip(grad, w)]
    assert abs(gb) < 1e-5 and max(abs(g) for g in grad) < 1e-5


def test_scoring_survives_an_observation_in_the_session(spark, small, scratch):
    """Counting rows with an Observation leaves an object in the session that can't be sent to executors."""
    seen = Observation()
    small.observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    model = fit_pipeline(small, SPEC)
    assert score(model, small).count() == 8 and seen.get["n"] == 10
    small.write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(small.schema).parquet(f"{scratch}/feed")
    query = score(model, stream).writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch}/progress").format("parquet").start(f"{scratch}/scores")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/scores").count() == 8
