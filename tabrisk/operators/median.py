"""Exact median of a large column without gathering it into one buffer.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer.  Here approximate quantiles bracket the two middle
ranks, a count finds how many rows fall below the bracket, and the
bracket is narrowed until it holds few enough rows to select the exact
middle values directly.  Every step is a distributed aggregation; only a
handful of numbers reach the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SELECT_LIMIT = 200_000


def exact_median(df: DataFrame, col: str, select_limit: int = SELECT_LIMIT) -> float | None:
    """The exact median of non-NULL, non-NaN ``col``: the mean of the two middle values
    when the count is even.  None for an empty column."""
    v = F.col(col).cast("double")
    values = df.select(v.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = values.count()
        if n == 0:
            return None
        k1, k2 = (n - 1) // 2, n // 2  # 0-based middle ranks
        lo, hi = None, None           # current bracket [lo, hi] of values; None = open
        below = 0                     # rows strictly below lo
        inside = n
        accuracy = 10_000
        while inside > select_limit:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("x") >= lo)
            if hi is not None:
                cond = cond & (F.col("x") <= hi)
            part = values.where(cond)
            r1 = (k1 - below) / max(inside - 1, 1)
            r2 = (k2 - below) / max(inside - 1, 1)
            margin = 2.0 / accuracy
            q = [max(0.0, r1 - margin), min(1.0, r2 + margin)]
            new_lo, new_hi = part.agg(F.percentile_approx("x", q, accuracy)).first()[0]
            stats = part.agg(
                F.count_if(F.col("x") < new_lo).alias("below"),
                F.count_if((F.col("x") >= new_lo) & (F.col("x") <= new_hi)).alias("inside"),
            ).first()
            nb, ni = below + stats["below"], stats["inside"]
            if new_lo == new_hi and nb <= k1 and k2 < nb + ni:
                return new_lo
            if nb <= k1 and k2 < nb + ni and ni < inside:
                lo, hi, below, inside = new_lo, new_hi, nb, ni
            else:
                accuracy *= 4
                if accuracy > 10_000_000:
                    break
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("x") >= lo)
        if hi is not None:
            cond = cond & (F.col("x") <= hi)
        # One row per distinct value, however many rows tie at it.
        by_value = values.where(cond).groupBy("x").count().orderBy("x").collect()
        reached = list(accumulate((row["count"] for row in by_value), initial=below))[1:]
        a, b = (by_value[bisect_right(reached, k)]["x"] for k in (k1, k2))
        return (a + b) / 2.0
    finally:
        values.unpersist()


def median_split(df: DataFrame, col: str, out_col: str = "median_label") -> DataFrame:
    """Keep rows with a valid ``col`` and label them 1 when strictly above the exact median."""
    m = exact_median(df, col)
    valid = df.where(F.col(col).isNotNull() & ~F.isnan(col))
    if m is None:
        return valid.withColumn(out_col, F.lit(0).cast("int"))
    return valid.withColumn(out_col, (F.col(col) > F.lit(m)).cast("int"))
