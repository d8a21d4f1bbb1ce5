"""Ranking and threshold metrics on small tables built here, checked by hand or brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.functions.derive import auc_grade
from tabrisk.operators.curves import binned_auc, curve_auc, exact_auc, roc_curve, score_histogram
from tabrisk.operators.prefix import running_totals
from tests.conftest import assert_rows_close

# Ten scored rows with a tie across classes (0.8) and a score on the threshold (0.5).
LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.5, 0.4, 0.3, 0.3, 0.1]


@pytest.fixture
def ten(spark):
    rows = [(i, l, s, 1.0 if s > 0.5 else 0.0) for i, (l, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "id int, label int, p double, prediction double")


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_small(ten):
    row = exact_auc(ten, [], "p").first()
    assert row["n_rows"] == 10 and row["positives"] == 4
    assert row["auc"] == pytest.approx(0.8125)


def test_roc_points_small(ten):
    pts = sorted(roc_curve(ten, [], "p").collect(), key=lambda r: r["point_index"])
    got = [(round(r["fpr"] * 6), round(r["tpr"] * 4)) for r in pts]
    # Candidates (0,1) (1,2) (1,3) (2,3) (3,3) (3,4) (5,4) (6,4); (2,3) is collinear.
    assert got == [(0, 0), (0, 1), (1, 2), (1, 3), (3, 3), (3, 4), (5, 4), (6, 4)]
    assert math.isinf(pts[0]["threshold"])
    area = curve_auc(roc_curve(ten, [], "p"), []).first()
    assert area["n_points"] == 8 and area["auc"] == pytest.approx(0.8125)


@pytest.mark.parametrize("buckets", [2, 3, 7])
def test_running_totals_stitch_buckets(spark, buckets):
    rng = random.Random(buckets)
    rows = [(g, float(s), float(rng.randint(0, 3))) for g in ("a", "b") for s in rng.sample(range(200), 60)]
    df = spark.createDataFrame(rows, "g string, score double, v double")
    out = running_totals(df, ["g"], "score", ["v"], descending=True, with_next=True, buckets=buckets)
    expected = []
    for g in ("a", "b"):
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: -r[1])
        total = 0.0
        for i, (_, s, v) in enumerate(grp):
            total += v
            nxt = grp[i + 1][2] if i + 1 < len(grp) else None
            expected.append((g, s, v, total, nxt))
    assert_rows_close(out.select("g", "score", "v", "cum_v", "next_v").collect(), expected)


def test_grouped_auc_and_roc_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for g in ("x", "y", "z"):
        for _ in range(300):
            label = rng.randint(0, 1)
            rows.append((g, label, round(rng.random() * 0.6 + 0.3 * label, 2)))
    rows.append(("only_pos", 1, 0.5))
    df = spark.createDataFrame(rows, "g string, label int, p double")
    got = {r["g"]: r["auc"] for r in exact_auc(df, ["g"], "p", buckets=5).collect()}
    for g in ("x", "y", "z", "only_pos"):
        sub = [(l, s) for gg, l, s in rows if gg == g]
        want = brute_auc([l for l, _ in sub], [s for _, s in sub])
        assert (got[g] is None) if want is None else got[g] == pytest.approx(want, abs=1e-12)
    areas = {r["g"]: r["auc"] for r in curve_auc(roc_curve(df, ["g"], "p", buckets=5), ["g"]).collect()}
    assert set(areas) == {"x", "y", "z"}
    for g in ("x", "y", "z"):
        assert areas[g] == pytest.approx(got[g], abs=1e-12)


def test_auc_shuffles_bucketed_scores_once(spark):
    """Bucket totals are added to the buckets' sums, not joined back to every score."""
    df = spark.range(3000).selectExpr("id % 3 AS g", "cast(id % 2 AS int) AS label", "rand(1) AS p")
    plan = exact_auc(df, ["g"], "p", buckets=4)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange rangepartitioning") == 1


def test_binned_auc_exact_with_few_scores_and_close_otherwise(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "label int, p double").withColumn(
        "p", F.col("p") * 0.5 + F.col("label") * 0.3)
    exact = exact_auc(df, [], "p").first()["auc"]
    approx = binned_auc(df, [], "p", num_bins=100).first()["auc"]
    assert abs(exact - approx) < 1e-2
    coarse = df.withColumn("p", F.round("p", 1))
    assert binned_auc(coarse, [], "p", num_bins=100).first()["auc"] == pytest.approx(
        exact_auc(coarse, [], "p").first()["auc"], abs=1e-12)


def test_binned_auc_stays_close_when_few_scores_hold_most_rows(spark):
    """Most rows sit on 20 neighbouring scores among 20,000."""
    rng = random.Random(5)
    rows = [(i % 2, i / 20_000) for i in range(20_000)]
    for _ in range(60_000):
        at = rng.randrange(20)
        rows.append((int(rng.random() < at / 20), (10_000 + at) / 20_000))
    df = spark.createDataFrame(rows, "label int, p double")
    exact = exact_auc(df, [], "p").first()["auc"]
    assert binned_auc(df, [], "p").first()["auc"] == pytest.approx(exact, abs=1e-3)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(11)
    values = list(rng.beta(2, 5, 1000)) + [0.0, 1.0]
    df = spark.createDataFrame([(1, float(v)) for v in values] + [(2, 0.4), (2, 0.4)],
                               "label int, p double")
    out = {(r["label"], r["bin"]): r for r in score_histogram(df, ["label"], "p", 30).collect()}
    counts, edges = np.histogram(np.array(values), bins=30)
    for b in range(30):
        r = out[(1, b)]
        assert r["count"] == counts[b]
        assert r["bin_lower"] == edges[b] and r["bin_upper"] == edges[b + 1]
    const = [out[(2, b)] for b in range(30)]
    assert sum(r["count"] for r in const) == 2
    assert const[0]["bin_lower"] == pytest.approx(-0.1) and const[-1]["bin_upper"] == pytest.approx(0.9)


def test_auc_grade_bounds(spark):
    df = spark.createDataFrame([(0.75,), (0.85,), (0.86,), (None,)], "auc double")
    got = [r[0] for r in df.select(auc_grade("auc")).collect()]
    assert got == ["needs tuning", "good", "excellent", None]


def test_bucketing_never_changes_results_on_real_decisions(spark, data_root):
    from tabrisk.plans.decisions import scored_decisions

    scored = scored_decisions(spark, f"{data_root}/sf0.01")
    one = roc_curve(scored, ["model_version"], "p", buckets=1).collect()
    many = roc_curve(scored, ["model_version"], "p", buckets=16).collect()
    assert_rows_close([tuple(r) for r in many], [tuple(r) for r in one], rel=0, abs_tol=0)
    a1 = exact_auc(scored, ["model_version"], "p", buckets=1).collect()
    a16 = exact_auc(scored, ["model_version"], "p", buckets=16).collect()
    assert_rows_close([tuple(r) for r in a16], [tuple(r) for r in a1], rel=1e-12, abs_tol=1e-12)


def test_roc_properties_on_real_decisions(spark, data_root):
    from tabrisk.plans.decisions import decision_roc_curve

    pts = decision_roc_curve(spark, f"{data_root}/odd").collect()
    by_version = {}
    for r in pts:
        by_version.setdefault(r.model_version, []).append(r)
    assert by_version
    for rows in by_version.values():
        rows.sort(key=lambda r: r.point_index)
        assert [r.point_index for r in rows] == list(range(len(rows)))
        assert math.isinf(rows[0].threshold) and (rows[0].fpr, rows[0].tpr) == (0.0, 0.0)
        assert (rows[-1].fpr, rows[-1].tpr) == (1.0, 1.0)
        for a, b in zip(rows, rows[1:]):
            assert b.fpr >= a.fpr and b.tpr >= a.tpr and b.threshold < a.threshold
