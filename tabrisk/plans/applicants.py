"""Jobs over the application feed: current rows, profiles and derived columns.

The feed holds every received version of an application.  Most jobs work
on *current applications*: per application_id, the version with the
latest ``received_at``.  Each job narrows its columns before that
reduction so the Parquet scan reads only what it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.columns import APPLICANT_COLUMNS, NUMERIC_FEATURES, SUMMARY_COLUMNS
from tabrisk.functions.derive import age_band, employment_points, is_missing, latent_score
from tabrisk.operators.median import median_split
from tabrisk.operators.profile import (
    SUMMARY_STATISTICS,
    describe_numeric,
    label_distribution,
    missing_counts,
    ordered_preview,
    outcome_rates,
    summary_aggregates,
    table_shape,
)
from tabrisk.operators.versions import latest_versions
from tabrisk.sources.tables import read_table

KEY = "application_id"
VERSION = "received_at"


def application_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def current_rows(spark: SparkSession, data_dir: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Current applications (latest received version per id), optionally narrowed."""
    cols = list(APPLICANT_COLUMNS) if columns is None else list(columns)
    return latest_versions(application_feed(spark, data_dir), KEY, VERSION, cols)


def current_applications_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen columns of every current application."""
    return current_rows(spark, data_dir)


def applicant_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the raw feed (every version), column count, names and types."""
    return table_shape(application_feed(spark, data_dir))


def applicant_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, *SUMMARY_COLUMNS])
    return describe_numeric(cur, SUMMARY_COLUMNS)


def applicant_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, *NUMERIC_FEATURES])
    return missing_counts(cur, NUMERIC_FEATURES).select("column_name", "missing")


def applicant_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, "label"])
    return label_distribution(cur, "label")


def applicant_feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [KEY, *NUMERIC_FEATURES, "employment_type", "age_group", "label"]
    return current_rows(spark, data_dir, cols)


def applicant_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, "age", "age_group"])
    band = age_band("age")
    return cur.select(KEY, "age", band.alias("age_band"),
                      (F.col("age_group") == band).alias("matches"))


def applicant_employment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, "employment_type"])
    return cur.select(KEY, "employment_type", employment_points().alias("points"))


def _latent(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [KEY, "income", "loan_amount", "credit_utilization", "repayment_history",
            "num_existing_loans", "employment_type"]
    cur = current_rows(spark, data_dir, cols)
    return cur.select(KEY, latent_score().alias("latent"))


def applicant_latent_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latent(spark, data_dir)


def median_split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the latent score is strictly above its exact median, else 0."""
    return median_split(_latent(spark, data_dir), "latent", "median_label")


def applicant_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ordered_preview(current_rows(spark, data_dir), [KEY], n)


def _entry(section: str, column: str, statistic: str, value: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(column).alias("column_name"),
                    F.lit(statistic).alias("statistic"), value.cast("double").alias("value"))


def profile_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table: shape, numeric summaries, missing counts and label counts.

    Grouping sets give the totals and the rows per label from one reduction of the feed.
    """
    cur = current_rows(spark, data_dir, [KEY, *NUMERIC_FEATURES, "label"])
    aggs = [F.grouping("label").alias("_total"), F.count("*").alias("rows"), *summary_aggregates(SUMMARY_COLUMNS)]
    for c in NUMERIC_FEATURES:
        aggs.append(F.count_if(is_missing(c, cur.schema[c].dataType)).alias(f"{c}__missing"))
    entries = [_entry("shape", "*", "rows", F.col("rows")),
               _entry("shape", "*", "columns", F.lit(float(len(APPLICANT_COLUMNS))))]
    for c in SUMMARY_COLUMNS:
        entries += [_entry("summary", c, s, F.col(f"{c}__{s}")) for s in SUMMARY_STATISTICS]
    entries += [_entry("missing", c, "missing", F.col(f"{c}__missing")) for c in NUMERIC_FEATURES]
    label = F.struct(F.lit("label").alias("section"), F.lit("label").alias("column_name"),
                     F.coalesce(F.col("label").cast("string"), F.lit("null")).alias("statistic"),
                     F.col("rows").cast("double").alias("value"))
    profile = cur.groupingSets([[], ["label"]], "label").agg(*aggs)
    return profile.select(F.inline(F.when(F.col("_total") == 1, F.array(*entries)).otherwise(F.array(label))))


def label_rate_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, "broker_id", "label"])
    labelled = cur.where(F.col("label").isNotNull() & F.col("broker_id").isNotNull())
    return outcome_rates(labelled, ["broker_id"]).select(
        "broker_id", "applications", "good", "bad", "good_rate")


def numeric_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, *SUMMARY_COLUMNS, "label"])
    return describe_numeric(cur.where(F.col("label").isNotNull()), SUMMARY_COLUMNS, ["label"])


def missing_counts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, "channel", *NUMERIC_FEATURES])
    return missing_counts(cur, NUMERIC_FEATURES, ["channel"]).select(
        "channel", "column_name", "rows", "missing")


def label_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(spark, data_dir, [KEY, "age", "label"])
    banded = cur.where(F.col("label").isNotNull()).withColumn("age_band", age_band("age"))
    return outcome_rates(banded, ["age_band"], with_bad=False).select(
        "age_band", "applications", "good", "good_rate")


CORRECTED_FIELDS = ("income", "loan_amount", "repayment_history", "label")


def application_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: applications, those with more than one version, and how many had
    income, loan amount, repayment history or label changed between their first and
    latest version (NULL to a value counts as a change).

    One aggregation keyed by application_id takes the earliest and latest
    version with ``min_by``/``max_by`` (combined map-side), then a second,
    small aggregation counts per channel.
    """
    feed = application_feed(spark, data_dir).select(
        KEY, VERSION, "channel", *CORRECTED_FIELDS).distinct()
    packed = F.struct(*[F.col(c) for c in ("channel", *CORRECTED_FIELDS)])
    per_app = feed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(packed, F.col(VERSION)).alias("first"),
        F.max_by(packed, F.col(VERSION)).alias("last"),
    )
    changed = {c: ~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")) for c in CORRECTED_FIELDS}
    return per_app.groupBy(F.col("last.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("versions") > 1).alias("revised"),
        *[F.count_if(cond).alias(f"{c}_changed") for c, cond in changed.items()],
    )
