"""Streaming jobs over the credit tables, run until the available input is processed.

Each job keeps its checkpoint and output under the session's shared
folder, so running it again resumes from the checkpoint rather than
starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.columns import APPLICANT_COLUMNS
from tabrisk.plans.credit_model import saved_model
from tabrisk.session import job_dir
from tabrisk.sources.tables import read_table, table_path
from tabrisk.streaming.jobs import (
    MATCHED_SCHEMA,
    current_table_stream,
    decision_monitor_stream,
    intake_counts_stream,
    matched_outcomes,
    outcome_matching_stream,
    request_scoring_stream,
)
from tabrisk.streaming.upserts import read_upserted


def _schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file glob) to stream a table from, whether it is one file or a folder."""
    path = table_path(data_dir, name)
    files = read_table(spark, data_dir, name).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return data_dir, f"{name}.parquet"
    return path, "*.parquet"


def streaming_decision_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model version and UTC day, kept by a stream over the log."""
    base = job_dir(spark, "decision_monitor", data_dir)
    folder, glob = _source(spark, data_dir, "decisions")
    q = decision_monitor_stream(spark, folder, _schema(spark, data_dir, "decisions"),
                                f"{base}/counts", f"{base}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/counts").select(
        "model_version", "day", "label", "prediction", "count")


def streaming_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake per channel (versions, applications, late versions) kept by a stream."""
    base = job_dir(spark, "intake_counts", data_dir)
    folder, glob = _source(spark, data_dir, "applications")
    q = intake_counts_stream(spark, folder, _schema(spark, data_dir, "applications"),
                             f"{base}/counts", f"{base}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/counts").select(
        "day", "channel", "versions", "applications", "late_versions")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request scored once by the saved model, appended by an exactly-once stream."""
    base = job_dir(spark, "request_scoring", data_dir)
    model = saved_model(spark, data_dir)
    folder, glob = _source(spark, data_dir, "score_requests")
    q = request_scoring_stream(spark, folder, _schema(spark, data_dir, "score_requests"), model,
                               f"{base}/scores", f"{base}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/scores").select(
        "request_id", "requested_at", "margin", "prob_good", "prediction")


def current_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application feed upserted into a current table by a checkpointed stream."""
    base = job_dir(spark, "application_changes", data_dir)
    folder, glob = _source(spark, data_dir, "applications")
    schema = _schema(spark, data_dir, "applications")
    current_table_stream(spark, folder, schema, "application_id", "received_at",
                         f"{base}/table", f"{base}/checkpoint", file_glob=glob).awaitTermination()
    return read_upserted(spark, f"{base}/table", schema).select(*APPLICANT_COLUMNS)


def stream_outcome_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged decisions with the outcome of their application, matched as both feeds arrive."""
    base = job_dir(spark, "outcome_changes", data_dir)
    feeds = [(_source(spark, data_dir, name), _schema(spark, data_dir, name)) for name in ("decisions", "applications")]
    outcome_matching_stream(spark, *feeds[0], *feeds[1], f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return matched_decisions(read_upserted(spark, f"{base}/table", MATCHED_SCHEMA))


def matched_decisions(table: DataFrame) -> DataFrame:
    """The decisions of an outcome-matching table whose outcome is known."""
    return matched_outcomes(table).select(
        "decision_id", "model_version", "decided_at", "prediction", "label",
        (F.col("prediction") == F.col("label")).alias("correct"))
