"""A table kept up to date by adding a small file of changes for each batch.

The table is a list of runs, oldest first.  Each run holds one row per key: the
newest of the batches it came from.  A merge writes the batch as a run of its own,
and joins it with the runs before it only while these are not much larger.  So a
small batch never rewrites a large table, every row is rewritten only a few times
(the logarithm of the table's size), and there are never many runs.

Readers take the newest row per key over all runs.  The list of runs is itself a
small table, written last; readers take the newest list that is whole, so they
always see a complete table, also while a merge runs or after one was cut short.
Merging a batch again changes nothing.

Files that no list names any more are left in place for running readers;
remove old ``data`` and ``states`` folders on the storage's own schedule.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabrisk.session import newest_whole

#: A run is joined with the one before it unless that has this many times its rows.
GROWTH = 2
_STATE = "place int, folder string, n_rows long, keys array<string>, version string"


def _runs(spark: SparkSession, table: str) -> list[Row]:
    """The runs of the last whole merge, oldest first; their number grows with the logarithm of the rows."""
    state = newest_whole(spark, f"{table}/states")
    return spark.read.schema(_STATE).parquet(state).orderBy("place").collect() if state else []


def _newest(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    by_version = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return rows.withColumn("_rank", F.row_number().over(by_version)).where("_rank = 1").drop("_rank")


def read_upserted(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table as its last whole merge left it; empty before the first.

    ``schema`` must hold the key and version columns.
    """
    runs = _runs(spark, table)
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[run.folder for run in runs])
    return rows if len(runs) == 1 else _newest(rows, runs[-1]["keys"], runs[-1].version)


def merge_batch(batch: DataFrame, table: str, keys: Sequence[str], version: str) -> None:
    """Merge ``batch`` into ``table``: per ``keys``, the row with the greatest ``version`` stays."""
    spark = batch.sparkSession
    name = f"{time.time_ns():020d}"

    def write(rows: DataFrame, folder: str) -> tuple[str, int]:
        _newest(rows, keys, version).write.parquet(folder)
        return folder, spark.read.schema(batch.schema).parquet(folder).count()

    folder, size = write(batch, f"{table}/data/{name}")
    if not size:
        return
    kept = [(run.folder, run.n_rows) for run in _runs(spark, table)]
    joined = [folder]
    while kept and kept[-1][1] < GROWTH * size:
        older, rows = kept.pop()
        joined.append(older)
        size += rows
    if len(joined) > 1:
        folder, size = write(spark.read.schema(batch.schema).parquet(*joined), f"{table}/data/{name}-joined")
    state = [(place, *run, list(keys), version) for place, run in enumerate([*kept, (folder, size)])]
    spark.createDataFrame(state, _STATE).coalesce(1).write.parquet(f"{table}/states/{name}")
