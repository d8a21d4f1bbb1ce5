"""Gapless positions inside groups of any size.

``row_number`` over a group's window sorts the whole group in one task.
Here the rows are range-partitioned by group and order once, so that a
large group spreads over many tasks, and stored.  A small table with one
row per group and partition then gives each partition its first position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                  name: str = "position") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... inside each group, by ``order``.

    NULL is a group like any other.  Rows that tie in ``order`` get
    different positions in no particular order, so end ``order`` with a key
    where reruns must agree.  ``df`` is evaluated twice (once to sample the
    range boundaries): pass stored or cheap rows.
    """
    ranged = (
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _ROW_BITS))
    )
    ranged = stored(ranged)
    ahead = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(*group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(ahead), F.lit(0)) - F.col("_first"))
        .select(*[F.col(g).alias(f"_g_{g}") for g in group], F.col("_part").alias("_p"), "_start")
    )
    same = reduce(
        lambda a, b: a & b,
        [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group],
        F.col("_part") == F.col("_p"),
    )
    placed = ranged.join(starts, same).withColumn(name, F.col("_row") + F.col("_start"))
    return placed.select(*df.columns, name)
