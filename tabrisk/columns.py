"""Column names and declared schemas shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The six numeric model inputs, in model order.
NUMERIC_FEATURES = (
    "age",
    "income",
    "loan_amount",
    "credit_utilization",
    "repayment_history",
    "num_existing_loans",
)

# The two categorical model inputs, in model order.
CATEGORICAL_FEATURES = ("employment_type", "age_group")

# Names of the coded categorical inputs inside a fitted pipeline.
CATEGORY_CODE_COLUMNS = ("employment_indexed", "age_group_indexed")

# All eight model inputs in the order the feature vector holds them.
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORY_CODE_COLUMNS

# The four columns whose distribution is summarised in profiles.
SUMMARY_COLUMNS = ("income", "loan_amount", "credit_utilization", "repayment_history")

# Floating-point numeric inputs, where NaN also counts as missing.
FLOAT_FEATURES = ("credit_utilization",)

LABEL = "label"

APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("broker_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.IntegerType()),
        T.StructField("loan_amount", T.IntegerType()),
        T.StructField("credit_utilization", T.DoubleType()),
        T.StructField("repayment_history", T.IntegerType()),
        T.StructField("num_existing_loans", T.IntegerType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("remarks", T.StringType()),
    ]
)

APPLICANT_COLUMNS = tuple(f.name for f in APPLICATION_SCHEMA.fields)

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("decision_id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("broker_id", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("income", T.LongType()),
        T.StructField("loan_amount", T.LongType()),
        T.StructField("credit_utilization", T.DoubleType()),
        T.StructField("repayment_history", T.LongType()),
        T.StructField("num_existing_loans", T.LongType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("age_group", T.StringType()),
    ]
)

# The nine fields of an applicant record as brokers upload it, typed.
UPLOAD_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.IntegerType()),
        T.StructField("loan_amount", T.IntegerType()),
        T.StructField("credit_utilization", T.DoubleType()),
        T.StructField("repayment_history", T.IntegerType()),
        T.StructField("num_existing_loans", T.IntegerType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("label", T.IntegerType()),
    ]
)
