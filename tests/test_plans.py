"""Physical plans stay JVM-side: no Python UDF evaluation and no global window over rows."""

import pytest

from tabrisk.operators import prefix
from tabrisk.plans import applicants, credit_model, decisions

LAZY_JOBS = [
    applicants.applicant_numeric_summary, applicants.applicant_missing_counts,
    applicants.applicant_label_distribution, applicants.applicant_age_band,
    applicants.applicant_latent_score, applicants.profile_applicants,
    applicants.label_rate_by_broker, applicants.missing_counts_by_channel,
    decisions.decision_auc, decisions.decision_auc_binned, decisions.decision_roc_curve,
    decisions.decision_curve_auc, decisions.decision_score_histogram,
    decisions.monthly_auc_by_version, decisions.auc_by_broker_tier,
    decisions.decision_metrics_summary, decisions.score_stability_by_month,
    credit_model.score_holdout_rows, credit_model.holdout_roc_curve,
    credit_model.unscorable_requests, credit_model.scored_requests_by_channel,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in a plan line."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def global_windows(plan: str) -> list[str]:
    """Window operators without partition keys: printed as [exprs], [order] only.

    Windows ordered by the range bucket alone are exempt: they run over the
    per-bucket totals, whose size is bounded by the bucket count, not the rows.
    """
    found = []
    for line in plan.splitlines():
        i = line.find("Window [")
        if i >= 0 and bracket_groups(line[i:]) < 3:
            order = line[line.rfind("["):]
            if not order.startswith("[_bucket#"):
                found.append(line.strip())
    return found


def test_detector_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("g", F.col("id") % 2).withColumn(
        "r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert global_windows(physical_plan(bad))
    assert not global_windows(physical_plan(good))


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda f: f.__name__)
def test_plan_has_no_python_and_no_global_window(spark, data_root, job, monkeypatch):
    # Tiny buckets, so the plans take the path that large groups take: a
    # group within one bucket is sorted in one task by design, which is only
    # right while the bucket is small.
    monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 20)
    plan = physical_plan(job(spark, f"{data_root}/sf0.001"))
    for node in PYTHON_NODES:
        assert node not in plan, node
    assert not global_windows(plan)


def test_hot_keys_are_combined_before_the_shuffle(spark, data_root):
    """A key holding a large share of rows reaches the reducer as partial rows only."""
    data = f"{data_root}/sf0.001"
    current = physical_plan(applicants.current_rows(spark, data, ["application_id", "label"]))
    # The newest row per key is kept on the map side, before the exchange.
    below_shuffle = current[current.index("Exchange"):]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle
    brokers = physical_plan(applicants.label_rate_by_broker(spark, data))
    assert "partial_count" in brokers
    rows = [(1, i, "x") for i in range(300)] + [(k, 0, "y") for k in range(2, 600)]
    df = spark.createDataFrame(rows, "id int, ts int, v string")
    from tabrisk.operators.versions import latest_versions

    hot = latest_versions(df, "id", "ts").where("id = 1").collect()
    assert [tuple(r) for r in hot] == [(1, 299, "x")]
