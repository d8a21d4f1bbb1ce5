"""Jobs over broker CSV uploads and CSV exports of the application table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.columns import APPLICATION_SCHEMA, UPLOAD_RECORD_SCHEMA
from tabrisk.functions.hashing import in_training_split
from tabrisk.operators.model import coefficient_table, fit_pipeline
from tabrisk.plans.applicants import current_rows
from tabrisk.plans.credit_model import SPEC
from tabrisk.session import job_dir
from tabrisk.sources.csv_io import csv_read, csv_write
from tabrisk.sources.models import model_save
from tabrisk.sources.tables import read_table
from tabrisk.sources.uploads import judge_upload_lines

UPLOAD_COLUMNS = ["file_name", "line_no", *[f.name for f in UPLOAD_RECORD_SCHEMA.fields]]


def ingest_uploads(lines: DataFrame, path: str, replace_files: bool = False) -> None:
    """Parse upload lines once and write every verdict, partitioned by file.

    Valid rows, quarantined lines and headers land in one table in a single
    pass, told apart by ``status``.  A file is replaced as a whole when it is
    sent again, whichever way its lines' verdicts changed.  With ``replace_files``
    (for a table the caller's job owns), dynamic partition overwrite
    replaces only the files present in ``lines``, so re-ingesting a file
    (or rerunning after a stop) gives the same table without touching
    other files' rows; otherwise an existing table is an error.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        # Too few input splits (e.g. one large row group): spread the parsing.
        lines = lines.repartition(parallelism)
    judged = judge_upload_lines(lines)
    # Rebalance by file before the partitioned write: few files per upload,
    # while adaptive execution splits an upload that holds a large share of lines.
    writer = (judged.withColumn("source_file", F.col("file_name"))
              .hint("rebalance", "source_file").write.partitionBy("source_file"))
    if replace_files:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_dir(spark, "uploads", data_dir)
    ingest_uploads(read_table(spark, data_dir, "upload_lines"), path, replace_files=True)
    return spark.read.parquet(path)


def ingest_upload_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid applicant rows of every uploaded file, typed by the declared schema."""
    return _ingested(spark, data_dir).where(F.col("status") == "valid").select(*UPLOAD_COLUMNS)


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined upload lines with their reason, as the ingestion writes them."""
    return _ingested(spark, data_dir).where(F.col("status") == "quarantine").select(
        "file_name", "line_no", "line", "reason")


def train_on_uploaded_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the credit model on labelled uploaded rows (75% by a hash of file and line),
    save it, and report coefficients and intercept."""
    rows = ingest_upload_csv(spark, data_dir).where(F.col("label").isNotNull())
    key = F.concat(F.col("file_name"), F.lit("#"), F.col("line_no").cast("string"))
    train = rows.where(in_training_split(key))
    model = fit_pipeline(train, SPEC)
    model_save(model, job_dir(spark, "upload_model", data_dir), overwrite=True)
    return coefficient_table(spark, model, SPEC)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current applications as a CSV folder and read it back with the declared schema."""
    path = job_dir(spark, "csv_export", data_dir)
    csv_write(current_rows(spark, data_dir), path, replace=True)
    return csv_read(spark, path, APPLICATION_SCHEMA)


BROKER_IN_PATH = r"brk_([0-9]+)/"


def upload_quality_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploading broker (from the ``brk_<id>/`` folder of each file): files, data
    lines, valid lines, quarantined lines by reason, and the quarantined share --
    which brokers send files that need fixing.  The tier comes from the broker table
    (NULL for brokers it lacks)."""
    judged = judge_upload_lines(read_table(spark, data_dir, "upload_lines"))
    broker = F.regexp_extract("file_name", BROKER_IN_PATH, 1)
    per_broker = (
        judged.withColumn("broker_id", F.when(broker != "", broker.cast("bigint")))
        .groupBy("broker_id")
        .agg(
            F.countDistinct("file_name").alias("files"),
            F.count_if(F.col("status") != "header").alias("data_lines"),
            F.count_if(F.col("status") == "valid").alias("valid"),
            F.count_if(F.col("reason") == "field_count").alias("field_count"),
            F.count_if(F.col("reason") == "bad_value").alias("bad_value"),
            F.count_if(F.col("reason") == "header").alias("bad_header"),
        )
    )
    tiers = read_table(spark, data_dir, "brokers").select("broker_id", "tier")
    return per_broker.join(tiers, "broker_id", "left").select(
        "broker_id", "tier", "files", "data_lines", "valid", "field_count", "bad_value",
        "bad_header",
        F.try_divide(F.col("field_count") + F.col("bad_value"), F.col("data_lines")).alias("quarantined_share"),
    )
