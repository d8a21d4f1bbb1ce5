"""Current state of a versioned feed: the latest version per key.

The feed holds every received version of a record (exact re-sends
included).  ``latest_versions`` keeps, per key, the row with the greatest
version timestamp, written as ``row_number() = 1`` over the key.  Spark
plans that as a group limit applied on both sides of the shuffle: each
map task first keeps only its newest row per key, so a key that holds a
large share of all rows reaches the reducer as at most one row per input
partition, never as one huge group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version_col: str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    ``columns`` selects (and orders) the output columns; narrowing it early
    prunes the scan.  Rows that tie on (key, version) must be identical,
    which makes the result independent of row order and batching.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    carried = list(dict.fromkeys(cols + [key, version_col]))
    newest = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return (
        df.select(*carried)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(*cols)
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of a narrow projection.

    When ``columns`` include a key whose equal values mark exact copies,
    this equals projecting the distinct rows of the whole table, while
    shuffling only the projected columns.
    """
    return df.select(*columns).distinct()
