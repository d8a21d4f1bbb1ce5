"""Streaming jobs resume from their checkpoint without losing or double-counting rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabrisk.operators.model import ModelSpec, fit_pipeline, score
from tabrisk.operators.versions import latest_versions
from tabrisk.plans import applicants, decisions, streams, uploads
from tabrisk.streaming.jobs import (
    MATCHED_SCHEMA,
    current_table_stream,
    decision_monitor_stream,
    intake_counts_stream,
    outcome_matching_stream,
    request_scoring_stream,
)
from tabrisk.streaming.upserts import merge_batch, read_upserted
from tests.conftest import assert_rows_close


def _split_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    # A global window is fine here: the test tables are small.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(scratch, name, table, parts, order_col):
    """Stage a table as numbered files; return (source folder, staged parts)."""
    staged = _split_files(table, f"{scratch}/{name}_staged", parts, order_col)
    source = f"{scratch}/{name}_source"
    return source, staged


def _release(spark, staged_path, source):
    spark.read.parquet(staged_path).coalesce(1).write.mode("append").parquet(source)


def test_decision_monitor_restarts(spark, data_root, scratch):
    data = f"{data_root}/odd"
    log = decisions.decision_log(spark, data)
    source, staged = _feed(scratch, "dec", log, 3, "decision_id")
    out, ckpt = f"{scratch}/dec_counts", f"{scratch}/dec_ckpt"
    for i, part in enumerate(staged):
        _release(spark, part, source)
        decision_monitor_stream(spark, source, log.schema, out, ckpt).awaitTermination()
        if i == 0:
            # Restart again with no new input: nothing changes.
            decision_monitor_stream(spark, source, log.schema, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("model_version", "day", "label", "prediction", "count")
    want = decisions.decision_day_counts(spark, data).select(
        "model_version", "day", "label", "prediction", "count")
    assert_rows_close(got.collect(), want.collect())


def test_intake_counts_restarts(spark, data_root, scratch):
    data = f"{data_root}/odd"
    feed = applicants.application_feed(spark, data)
    source, staged = _feed(scratch, "apps", feed, 2, "received_at")
    out, ckpt = f"{scratch}/intake", f"{scratch}/intake_ckpt"
    for part in staged:
        _release(spark, part, source)
        intake_counts_stream(spark, source, feed.schema, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    rows = feed.select("application_id", "received_at", "channel", "applied_at").distinct()
    day = F.to_date("applied_at")
    want = rows.groupBy(day.alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("application_id").alias("applications"),
        F.count_if(F.col("received_at") > F.col("applied_at") + F.expr("INTERVAL 24 HOURS")).alias("late"))
    assert_rows_close(got.select("day", "channel", "versions", "applications", "late_versions").collect(),
                      want.collect())


def test_current_table_restarts(spark, data_root, scratch):
    data = f"{data_root}/odd"
    feed = applicants.application_feed(spark, data)
    source, staged = _feed(scratch, "cur", feed, 3, "received_at")
    out, ckpt = f"{scratch}/current", f"{scratch}/current_ckpt"
    seen = None
    for part in staged:
        _release(spark, part, source)
        current_table_stream(spark, source, feed.schema, "application_id", "received_at",
                             out, ckpt).awaitTermination()
        seen = spark.read.parquet(source)
        got = read_upserted(spark, out, feed.schema)
        want = latest_versions(seen, "application_id", "received_at")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_request_scoring_exactly_once(spark, data_root, scratch):
    data = f"{data_root}/odd"
    requests = spark.read.parquet(f"{data}/score_requests.parquet")
    train = applicants.current_rows(spark, data).where("label IS NOT NULL")
    model = fit_pipeline(train, ModelSpec())
    source, staged = _feed(scratch, "req", requests, 3, "arrived_at")
    out, ckpt = f"{scratch}/scored", f"{scratch}/scored_ckpt"
    for part in staged:
        _release(spark, part, source)
        request_scoring_stream(spark, source, requests.schema, model, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id").distinct().count()
    want = score(model, requests.distinct(), keep=("request_id", "requested_at"))
    assert_rows_close(got.select("request_id", "requested_at", "margin", "prob_good", "prediction").collect(),
                      want.collect())


def test_csv_round_trip_on_odd_rows(spark, data_root):
    data = f"{data_root}/odd"
    back = uploads.csv_round_trip(spark, data)
    original = applicants.current_applications_batch(spark, data)
    assert back.schema == original.schema
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_merge_writes_in_proportion_to_the_batch(spark, scratch):
    schema = spark.createDataFrame([], "id long, version int, value string").schema
    table = f"{scratch}/upserts"
    rng = random.Random(3)
    held = {}

    def merge(rows):
        merge_batch(spark.createDataFrame(rows, schema), table, ["id"], "version")
        for row in rows:
            if row[0] not in held or held[row[0]][1] < row[1]:
                held[row[0]] = row
        kept = read_upserted(spark, table, schema)
        assert sorted(map(tuple, kept.collect())) == sorted(held.values())
        return set(kept.inputFiles())

    files = merge([(i, 1, f"{i} in version 1") for i in range(1000)])
    merged = 0
    for batch in range(2, 6):
        # Ids repeat within and between batches, some rows are older than the table's, some ids are new.
        rows = {(rng.randrange(1100), batch + rng.choice([0, -3])) for _ in range(20)}
        rows = [(i, version, f"{i} in version {version}") for i, version in rows]
        after = merge(rows)
        assert files <= after
        merged += len(rows)
        assert spark.read.parquet(*(after - files)).count() <= merged
        assert merge(rows) >= files  # a batch that comes again
        merged += len(rows)
    merge([(i, 9, "b") for i in range(900)])
    assert not files & set(read_upserted(spark, table, schema).inputFiles())
    merge([])


def test_outcomes_reach_decisions_in_any_order(spark, data_root, scratch):
    data = f"{data_root}/odd"
    log, feed = decisions.decision_log(spark, data), applicants.application_feed(spark, data)
    decided, staged_log = _feed(scratch, "match_dec", log, 2, "decision_id")
    applied, staged_feed = _feed(scratch, "match_app", feed, 2, "received_at")
    out, ckpt = f"{scratch}/matched", f"{scratch}/matched_ckpt"

    def run():
        outcome_matching_stream(spark, (decided, "*.parquet"), log.schema, (applied, "*.parquet"), feed.schema,
                                out, ckpt).awaitTermination()

    # The later outcomes come first, then decisions, then the earlier versions.
    for part, source in ((staged_feed[1], applied), (staged_log[0], decided), (staged_feed[0], applied),
                         (staged_log[1], decided)):
        _release(spark, part, source)
        if source == applied and part == staged_feed[1]:
            spark.read.parquet(staged_log[0]).limit(0).coalesce(1).write.mode("append").parquet(decided)
        run()
    got = streams.matched_decisions(read_upserted(spark, out, MATCHED_SCHEMA))
    current = latest_versions(feed, "application_id", "received_at", ["application_id", "label"])
    want = log.drop("label").distinct().join(current.where("label is not null"), "application_id").select(
        "decision_id", "model_version", "decided_at", "prediction", "label",
        (F.col("prediction") == F.col("label")).alias("correct"))
    assert_rows_close(got.collect(), want.collect())
