"""Generated applicant tables: same rows at any partitioning, stated domains, balanced label."""

from pyspark.sql import functions as F

from tabrisk.operators.model import ModelSpec, fit_pipeline
from tabrisk.sources.synth import generate_applicants


def test_same_rows_at_any_partitioning(spark):
    a = generate_applicants(spark, n=3000, seed=7, partitions=1)
    b = generate_applicants(spark, n=3000, seed=7, partitions=7)
    assert a.count() == 3000
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate_applicants(spark, n=3000, seed=8, partitions=1)
    assert a.exceptAll(c).count() > 0


def test_domains_and_balance(spark):
    df = generate_applicants(spark, n=4000, seed=42)
    r = df.agg(
        F.min("age"), F.max("age"), F.min("income"), F.max("income"),
        F.min("credit_utilization"), F.max("credit_utilization"),
        F.min("repayment_history"), F.max("repayment_history"),
        F.sum("label"), F.count_if(F.col("employment_type") == "Salaried"),
        F.count_if((F.col("age") < 30) & (F.col("age_group") != "Young")),
    ).first()
    assert 21 <= r[0] and r[1] <= 64 and 15000 <= r[2] and r[3] <= 149999
    assert 0.05 <= r[4] and r[5] <= 0.95 and r[6] >= 0 and r[7] <= 9
    assert r[8] == 2000  # strictly above the median: exactly half without ties
    assert 0.55 < r[9] / 4000 < 0.65
    assert r[10] == 0


def test_planted_signal_is_recovered(spark):
    df = generate_applicants(spark, n=4000, seed=1)
    coefs = list(fit_pipeline(df, ModelSpec()).stages[-1].coefficients)
    # income and repayment history raise the score; utilization and loans lower it
    assert coefs[1] > 0 and coefs[4] > 0 and coefs[3] < 0 and coefs[5] < 0
