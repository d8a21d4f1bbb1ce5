"""Scoring a few in-memory applicant records with a saved model."""

import pytest
from pyspark.sql import types as T

from tabrisk.operators.model import ModelSpec, fit_pipeline, score
from tabrisk.sources.models import model_load, model_save
from tabrisk.sources.records import records_source
from tabrisk.sources.synth import generate_applicants

# Three made-up applicants; integers arrive as bigint, as from a pandas frame.
NEW_APPLICANTS = [
    {"age": 28, "income": 35000, "loan_amount": 15000, "credit_utilization": 0.75,
     "repayment_history": 3, "num_existing_loans": 3, "employment_type": "Self-Employed",
     "age_group": "Young"},
    {"age": 45, "income": 80000, "loan_amount": 40000, "credit_utilization": 0.30,
     "repayment_history": 8, "num_existing_loans": 1, "employment_type": "Salaried",
     "age_group": "Middle"},
    {"age": 55, "income": 120000, "loan_amount": 25000, "credit_utilization": 0.10,
     "repayment_history": 9, "num_existing_loans": 0, "employment_type": "Salaried",
     "age_group": "Senior"},
]

SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("age", "income", "loan_amount")]
    + [T.StructField("credit_utilization", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in ("repayment_history", "num_existing_loans")]
    + [T.StructField(c, T.StringType()) for c in ("employment_type", "age_group")]
)


def test_records_scored_by_reloaded_model(spark, scratch):
    model = fit_pipeline(generate_applicants(spark, n=3000, seed=3), ModelSpec())
    path = f"{scratch}/model"
    model_save(model, path)
    records = records_source(spark, NEW_APPLICANTS, SCHEMA)
    assert records.count() == 3 and dict(records.dtypes)["age"] == "bigint"
    scored = score(model_load(path), records, keep=("income",)).collect()
    assert len(scored) == 3
    by_income = {r.income: r for r in scored}
    # The weak applicant scores lowest and the strong one highest.
    assert by_income[35000].prob_good < by_income[80000].prob_good < by_income[120000].prob_good
    for r in scored:
        assert r.prediction == (1.0 if r.prob_good > 0.5 else 0.0)
        assert 0.0 < r.prob_good < 1.0 and (r.margin > 0) == (r.prob_good > 0.5)
