"""Profiles, derived columns, hashing and the exact median on small tables built here."""

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.derive import age_band, employment_points, latent_score
from tabrisk.functions.hashing import hash32
from tabrisk.operators.median import exact_median, median_split
from tabrisk.operators.profile import describe_numeric, missing_counts, table_shape
from tabrisk.operators.versions import latest_versions

NAN = float("nan")


def test_describe_and_missing_with_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (None, None), (NAN, 2), (3.0, 3), (8.0, 4)], "x double, k int")
    d = describe_numeric(df, ["x"]).first()
    assert d["count"] == 4 and d["min"] == 1.0
    assert all(v != v for v in (d["mean"], d["stddev"], d["max"]))
    m = missing_counts(df, ["x", "k"]).collect()
    assert {r["column_name"]: r["missing"] for r in m} == {"x": 2, "k": 1}
    one = describe_numeric(spark.createDataFrame([(5.0,)], "x double"), ["x"]).first()
    assert one["stddev"] is None


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "a")] * 3, "id bigint, s string")
    rows = table_shape(df).collect()
    assert [(r.position, r.column_name, r.data_type, r.n_rows, r.n_columns) for r in rows] == [
        (0, "id", "bigint", 3, 2), (1, "s", "string", 3, 2)]


def test_bands_points_and_latent(spark):
    df = spark.createDataFrame(
        [(29, "Salaried"), (30, "Self-Employed"), (49, "salaried"), (50, " Salaried"), (None, None)],
        "age int, employment_type string")
    got = df.select(age_band("age"), employment_points()).collect()
    assert [tuple(r) for r in got] == [("Young", 0.8), ("Middle", 0.2), ("Middle", -1.0),
                                       ("Senior", -1.0), (None, -1.0)]
    row = spark.createDataFrame([(50000, 10000, NAN, 5, 1, "Salaried")],
                                "income int, loan_amount int, credit_utilization double, "
                                "repayment_history int, num_existing_loans int, employment_type string")
    assert row.select(latent_score()).first()[0] != row.select(latent_score()).first()[0]


def test_hash_split_value(spark):
    assert spark.range(1).select(hash32("split", F.lit(0))).first()[0] == 135324484


def test_latest_versions_keeps_newest(spark):
    rows = [(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, "c"), (2, 3, "d")]
    df = spark.createDataFrame(rows, "id int, ts int, v string")
    got = sorted(tuple(r) for r in latest_versions(df, "id", "ts").collect())
    assert got == [(1, 20, "b"), (2, 5, "c")]


@pytest.mark.parametrize("limit", [2, 100])
def test_exact_median(spark, limit):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,), (NAN,)], "x double")
    assert exact_median(df, "x", select_limit=limit) == 2.0
    labels = [r[0] for r in median_split(df, "x").orderBy("x").select("median_label").collect()]
    assert labels == [0, 0, 0, 1]
    many = spark.range(0, 10001).select((F.col("id") * 7 % 10001).cast("double").alias("x"))
    assert exact_median(many, "x", select_limit=50) == 5000.0
    even = spark.range(0, 10000).select(F.col("id").cast("double").alias("x"))
    assert exact_median(even, "x", select_limit=50) == 4999.5
