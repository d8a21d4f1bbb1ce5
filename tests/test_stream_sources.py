"""Stream jobs read a table whether it is one Parquet file or a folder of parts."""

from tabrisk.plans import decisions, streams
from tests.conftest import assert_rows_close


def test_monitor_reads_a_folder_table(spark, data_root, scratch):
    # A data folder whose decisions table is a folder of several part files.
    data = f"{scratch}/data"
    spark.read.parquet(f"{data_root}/odd/decisions.parquet").repartition(3).write.parquet(
        f"{data}/decisions.parquet")
    assert streams._source(spark, data, "decisions") == (f"{data}/decisions.parquet", "*.parquet")
    assert streams._source(spark, f"{data_root}/odd", "decisions") == (f"{data_root}/odd",
                                                                       "decisions.parquet")
    got = streams.streaming_decision_monitor(spark, data).collect()
    want = decisions.decision_day_counts(spark, data).select(
        "model_version", "day", "label", "prediction", "count").collect()
    assert_rows_close(got, want)
