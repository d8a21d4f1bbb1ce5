"""Audits of the saved model against plain Python over the same scores."""

from collections import Counter
from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tabrisk.operators.model import fit_pipeline
from tabrisk.plans import applicants, audits, cleaning, credit_model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


def _labels(spark, data):
    return {r.application_id: r.label for r in applicants.current_rows(spark, data, ["application_id", "label"]).collect()}


def test_reasons_add_up_to_the_distance_from_the_average(spark, data):
    reasons = {}
    for r in audits.decline_reasons(spark, data).collect():
        reasons.setdefault(r.request_id, {})[r.reason_rank] = r.contribution
    scored = credit_model.score_new_applicants(spark, data).where("prediction = 0").collect()
    assert {r.request_id for r in scored} == set(reasons)
    for pulls in reasons.values():
        assert [pulls[i] for i in range(1, 9)] == sorted(pulls.values())
    distances = [r.margin - sum(reasons[r.request_id].values()) for r in scored]
    assert max(distances, default=0) - min(distances, default=0) < 1e-6


def test_request_outcomes(spark, data):
    labels = _labels(spark, data)
    channel = {r.request_id: r.channel for r in credit_model.score_requests_table(spark, data).collect()}
    linked = {r.request_id: labels.get(r.application_id)
              for r in spark.read.parquet(f"{data}/request_applications.parquet").collect()}
    want = {}
    for r in credit_model.score_new_applicants(spark, data).collect():
        yes, label = r.prediction == 1, linked.get(r.request_id)
        want.setdefault(channel[r.request_id], Counter()).update(
            scored=1, approved=yes, known=label is not None, good=label == 1,
            known_approved=yes and label is not None, good_approved=yes and label == 1)
    got = {r.channel: r for r in audits.score_request_outcomes(spark, data).collect()}
    assert set(got) == set(want)
    for name, counts in want.items():
        assert {k: got[name][k] for k in counts} == dict(counts)
        assert got[name].approval_rate == pytest.approx(counts["approved"] / counts["scored"])


def test_replacement_impact_counts_every_scorable_decision(spark, data):
    rows = credit_model.with_assignment(applicants.current_rows(spark, data))
    scored = credit_model.score(credit_model.saved_model(spark, data), rows, keep=("application_id", "label", "is_train"))
    new = {r.application_id: r for r in scored.collect()}
    want = {}
    log = spark.read.parquet(f"{data}/decisions.parquet").where("prediction is not null")
    for d in log.select("decision_id", "application_id", "model_version", "prediction").distinct().collect():
        a = new.get(d.application_id)
        if a:
            key = d.model_version, a.is_train and a.label is not None, d.prediction, a.prediction
            want.setdefault(key, Counter()).update(decisions=1, known=a.label is not None, good=a.label == 1)
    got = {(r.model_version, r.in_training, r.old_prediction, r.new_prediction):
           {"decisions": r.decisions, "known": r.known, "good": r.good}
           for r in audits.model_replacement_impact(spark, data).collect()}
    assert got == {k: dict(v) for k, v in want.items()}


def test_backtest_learns_only_from_what_was_known(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = {r.quarter: r for r in audits.walk_forward_validation(spark, data).collect()}
    quarter = date(2025, 4, 1)
    known = applicants.application_feed(spark, data).where(
        "applied_at < timestamp'2025-04-01 00:00:00Z' and received_at < timestamp'2025-04-01 00:00:00Z'")
    train = applicants.latest_versions(known, "application_id", "received_at").where("label is not null")
    test = applicants.current_rows(spark, data).where(
        "label is not null and applied_at >= timestamp'2025-04-01 00:00:00Z' and applied_at < timestamp'2025-07-01 00:00:00Z'")
    model = fit_pipeline(train, credit_model.SPEC)
    scored = model.transform(test)
    exact = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0).evaluate(scored)
    assert got[quarter].train_rows == model.transform(train).count()
    assert got[quarter].test_rows == scored.count()
    assert got[quarter].auc == pytest.approx(exact, abs=1e-6)


def test_cleaning_again_changes_nothing(spark, data):
    once = cleaning.clean_applicant_table(spark, data)
    assert once.exceptAll(cleaning.clean_applicants(once)).count() == 0


def test_employment_spellings(spark):
    # Made-up spellings.
    given = ["self‐employed", " SALARIED\t", "un employed", "Saláried", "Retired", "", None]
    rows = spark.createDataFrame([(i, 30, 1, 1, 0.5, 1, 1, t, "Senior") for i, t in enumerate(given)],
                                 "i int, age int, income int, loan_amount int, credit_utilization double, "
                                 "repayment_history int, num_existing_loans int, employment_type string, age_group string")
    clean = cleaning.clean_applicants(rows).orderBy("i").collect()
    assert [r.employment_type for r in clean] == ["Self-Employed", "Salaried", "Unemployed", None, None, None, None]
    assert clean[0].age_group == "Middle" and clean[0].income is None
