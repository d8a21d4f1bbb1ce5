"""Streaming jobs over file feeds.

Each job reads a folder (or file) of Parquet as a stream, keeps its
progress and state in a checkpoint folder, and writes through a sink
that tolerates a replayed micro-batch:

- small aggregate tables are written whole each trigger (complete
  output mode, overwrite), so a replay rewrites the same table;
- row outputs use the file sink, whose commit log makes appends
  exactly-once;
- upserted tables gain a small file of changes for each batch, and
  merging a batch again changes nothing.

Stopping a job at any point and starting it again with the same
checkpoint resumes from the last committed batch: nothing is lost and
nothing is counted twice.  A table rewritten by a trigger that is cut
short is rewritten whole again when that batch is replayed.  Output
tables belong to their job: a job rewrites or appends to its own table
and to nothing else.  Large keyed state (seen ids) belongs in the RocksDB state store, which these jobs select.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabrisk.functions.derive import utc_day
from tabrisk.operators.model import score
from tabrisk.streaming.upserts import merge_batch

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def _state_store(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                files_per_trigger: int | None = None, file_glob: str = "*.parquet") -> DataFrame:
    """Parquet files of ``folder`` matching ``file_glob``, read as a stream in arrival order."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start(df: DataFrame, mode: str, checkpoint: str, once: bool,
           sink: Callable[[DataFrame, int], None] | None = None,
           path: str | None = None, trigger_seconds: int = 60) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def decision_monitor_stream(spark: SparkSession, source: str, schema: T.StructType,
                            table: str, checkpoint: str, once: bool = True,
                            files_per_trigger: int | None = None,
                            file_glob: str = "*.parquet") -> StreamingQuery:
    """Running confusion counts per (model_version, day, label, prediction).

    A decision logged twice counts once (state keyed by decision_id, no
    watermark, so no row is ever dropped as late).  The counts table is
    small -- versions x days x four cells -- and is rewritten whole.
    """
    _state_store(spark)
    log = read_stream(spark, source, schema, files_per_trigger, file_glob)
    rows = (log.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
            .select("decision_id", "model_version", "decided_at", "label", "prediction")
            .dropDuplicates(["decision_id"]))
    counts = (rows.withColumn("day", utc_day("decided_at"))
              .groupBy("model_version", "day", "label", "prediction")
              .agg(F.count(F.lit(1)).alias("count")))
    return _start(counts, "complete", checkpoint, once, sink=_overwrite_sink(table))


def intake_counts_stream(spark: SparkSession, source: str, schema: T.StructType,
                         table: str, checkpoint: str, once: bool = True,
                         files_per_trigger: int | None = None,
                            file_glob: str = "*.parquet") -> StreamingQuery:
    """Daily intake per (applied day, channel): versions, applications, late versions.

    Two de-duplicating branches of one source -- by version key and by
    (application, day, channel) -- feed one aggregation, so re-sends count
    once and rows arriving weeks late still land in their applied day.
    """
    _state_store(spark)
    feed = read_stream(spark, source, schema, files_per_trigger, file_glob)
    base = feed.select("application_id", "received_at", "channel", "applied_at").withColumn(
        "day", utc_day("applied_at"))
    late = (F.unix_micros("received_at") - F.unix_micros("applied_at")) > F.lit(LATE_AFTER_MICROS)
    versions = base.dropDuplicates(["application_id", "received_at"]).select(
        "day", "channel", F.lit(1).alias("v"), F.lit(0).alias("a"), late.cast("int").alias("l"))
    apps = base.dropDuplicates(["application_id", "day", "channel"]).select(
        "day", "channel", F.lit(0).alias("v"), F.lit(1).alias("a"), F.lit(0).alias("l"))
    counts = versions.unionByName(apps).groupBy("day", "channel").agg(
        F.sum("v").cast("bigint").alias("versions"),
        F.sum("a").cast("bigint").alias("applications"),
        F.sum("l").cast("bigint").alias("late_versions"))
    return _start(counts, "complete", checkpoint, once, sink=_overwrite_sink(table))


def request_scoring_stream(spark: SparkSession, source: str, schema: T.StructType,
                           model: PipelineModel, output: str, checkpoint: str,
                           once: bool = True, files_per_trigger: int | None = None,
                           duplicate_window: str | None = None,
                           file_glob: str = "*.parquet") -> StreamingQuery:
    """Score each request once with a model loaded once per run; append to ``output``.

    A duplicate delivery is an identical row, so de-duplication is keyed by
    request_id.  By default every seen id stays in state, so no request is
    ever dropped, however late its file arrives.  A feed known to arrive in
    ``arrived_at`` order may pass ``duplicate_window`` (e.g. "1 hour") to
    keep state only within that window of the newest arrival; rows older
    than the window would then be dropped as late.  Requests late relative
    to ``requested_at`` are scored like any other.  The file sink's commit
    log makes the output exactly-once across restarts.
    """
    _state_store(spark)
    feed = read_stream(spark, source, schema, files_per_trigger, file_glob)
    if duplicate_window:
        unique = (feed.withWatermark("arrived_at", duplicate_window)
                  .dropDuplicates(["request_id", "arrived_at"]))
    else:
        unique = feed.dropDuplicates(["request_id"])
    scored = score(model, unique, keep=("request_id", "requested_at"))
    return _start(scored, "append", checkpoint, once, path=output)


def current_table_stream(spark: SparkSession, source: str, schema: T.StructType,
                         key: str, version_col: str, table: str, checkpoint: str,
                         once: bool = True, files_per_trigger: int | None = None,
                         file_glob: str = "*.parquet") -> StreamingQuery:
    """Upsert a versioned feed into a current table: the latest version per key wins.

    Each trigger adds its rows as changes, at a cost that follows the batch and not
    the table.  The table after any batch equals the latest-version reduction of every row
    received so far.  Read it with ``read_upserted``.
    """
    feed = read_stream(spark, source, schema, files_per_trigger, file_glob)
    return _start(feed, "append", checkpoint, once,
                  sink=lambda batch, _: merge_batch(batch, table, [key], version_col))


#: What the outcome matching keeps: logged decisions, and per application one
#: row without decision that holds its latest version.
MATCHED_SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("decision_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("label", T.IntegerType()),
])


def matched_outcomes(table: DataFrame) -> DataFrame:
    """Each logged decision of an outcome-matching table with the label of its application's latest version."""
    outcomes = table.where("decision_id is null and label is not null").select("application_id", "label")
    return table.where("decision_id is not null").drop("label", "received_at").join(outcomes, "application_id")


def outcome_matching_stream(spark: SparkSession, decisions: tuple[str, str], decision_schema: T.StructType,
                            applications: tuple[str, str], application_schema: T.StructType,
                            table: str, checkpoint: str, once: bool = True,
                            files_per_trigger: int | None = None) -> StreamingQuery:
    """Match logged decisions with the outcomes of their applications as both arrive.

    ``decisions`` and ``applications`` are (folder, file glob).  Both feeds go
    into one table, so either may come first, however much later the other is,
    and a corrected outcome reaches the decisions already there.  Read the
    table with ``read_upserted`` and match its rows with ``matched_outcomes``.
    """
    def feed(source: tuple[str, str], schema: T.StructType) -> DataFrame:
        return read_stream(spark, source[0], schema, files_per_trigger, source[1])

    logged = feed(decisions, decision_schema).select(
        "application_id", "decision_id", "model_version", "decided_at", "prediction")
    versions = feed(applications, application_schema).select("application_id", "received_at", "label")
    both = logged.unionByName(versions, allowMissingColumns=True).select(*[f.name for f in MATCHED_SCHEMA.fields])
    return _start(both, "append", checkpoint, once, sink=lambda batch, _: merge_batch(
        batch, table, ["application_id", "decision_id"], "received_at"))
