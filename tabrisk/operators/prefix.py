"""Running totals over an ordered key, without a single-partition window.

``Window.partitionBy(group).orderBy(score)`` sends a whole group to one
task.  Ranking metrics need running totals over every distinct score of
a group, which can be as many as the rows, so this module splits the
rows into range buckets first:

1. Range partitioning by group and order column deals the rows into
   buckets that follow the order; a large group spreads over several, and
   small ones share.  The rows are stored with their bucket.
2. Totals per group and bucket (at most groups + buckets rows) give each
   bucket the sum of everything ahead of it.
3. A window over (group, bucket) adds the running total inside the
   bucket to that offset.

The bucket count follows the data: about a million rows per bucket at
most, and enough buckets to use every core once the table is large; a
small table is a single bucket.  Bucket edges only change how work is balanced,
never the result.  The small per-bucket tables are joined back with an
ordinary join, so adaptive execution broadcasts them only when their
measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.session import stored

DEFAULT_BUCKETS = None
ROWS_PER_BUCKET = 1_000_000
MIN_ROWS_TO_SPLIT = 100_000


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on null-safe equality of ``keys``, keeping one copy of each key.

    Right-side keys are renamed first, so joining two frames derived from
    the same input never yields ambiguous columns.
    """
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, F.lit(True), how)
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def bucket_count(df: DataFrame) -> int:
    """Buckets of about ``ROWS_PER_BUCKET`` rows at most, since a bucket is sorted
    within one task, and, once there are ``MIN_ROWS_TO_SPLIT`` rows per bucket to
    spare, enough of them to keep every core of the cluster busy."""
    rows = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // ROWS_PER_BUCKET), min(2 * cores, rows // MIN_ROWS_TO_SPLIT))


def with_range_bucket(df: DataFrame, group_cols: Sequence[str], order_col: str,
                      buckets: int | None = DEFAULT_BUCKETS, bucket_col: str = "_bucket",
                      store: bool = True) -> DataFrame:
    """Add ``bucket_col``, which ascends with ``order_col`` inside each group.

    With ``buckets`` None the count is sized from the data; a single bucket
    needs no shuffle.  A caller that reads the result only once need not ``store`` it.
    """
    if buckets is None:
        buckets = bucket_count(df)
    if buckets <= 1:
        return df.withColumn(bucket_col, F.lit(0))
    ranged = df.repartitionByRange(buckets, *group_cols, order_col)
    numbered = ranged.withColumn(bucket_col, F.spark_partition_id())
    return stored(numbered) if store else numbered


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   value_cols: Sequence[str], descending: bool = True,
                   with_next: bool = False, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over this row and all rows ahead of it.

    Rows must be unique per (group, order value).  "Ahead" means a larger
    order value when ``descending`` and a smaller one otherwise.  With
    ``with_next`` also add ``next_<v>``: the value of the row just behind
    this one (NULL for the last row of a group).
    """
    groups = list(group_cols)
    values = list(value_cols)
    b = "_bucket"
    bucketed = with_range_bucket(df, groups, order_col, buckets, b)

    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    row_order = F.col(order_col).desc() if descending else F.col(order_col).asc()

    totals = bucketed.groupBy(*groups, b).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    ahead = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets_cols = [F.coalesce(F.sum(f"_tot_{v}").over(ahead), F.lit(0)).alias(f"_off_{v}")
                    for v in values]
    if with_next:
        # The first row of each bucket, to stitch neighbours across bucket edges.
        heads = bucketed.groupBy(*groups, b).agg(
            F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order_col))
            if descending else
            F.min_by(F.struct(*[F.col(v) for v in values]), F.col(order_col))
        ).toDF(*groups, b, "_head")
        totals = _join_on(totals, heads, groups + [b])
        behind = Window.partitionBy(*groups).orderBy(bucket_order)
        offsets_cols += [F.lead(F.col(f"_head.{v}")).over(behind).alias(f"_nexthead_{v}")
                         for v in values]
    offsets = totals.select(*groups, b, *offsets_cols)

    joined = _join_on(bucketed, offsets, groups + [b])
    inside = Window.partitionBy(*groups, b).orderBy(row_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = joined
    for v in values:
        out = out.withColumn(f"cum_{v}", F.sum(v).over(inside) + F.col(f"_off_{v}"))
    if with_next:
        follow = Window.partitionBy(*groups, b).orderBy(row_order)
        for v in values:
            out = out.withColumn(
                f"next_{v}", F.coalesce(F.lead(v).over(follow), F.col(f"_nexthead_{v}")))
    drop = [b] + [f"_off_{v}" for v in values]
    if with_next:
        drop += [f"_nexthead_{v}" for v in values]
    return out.drop(*drop)


def class_counts(scored: DataFrame, group_cols: Sequence[str], score: Column | str,
                 label_col: str = "label", materialize: bool = True) -> DataFrame:
    """Positives (label 1) and negatives (label 0) per group and distinct score.

    The counts feed several consumers (bucket edges, bucket totals, running
    totals), so by default they are checkpointed to the session's shared
    checkpoint folder: the scored input is computed once and the lineage of
    everything downstream starts from the stored counts.
    """
    s = F.col(score) if isinstance(score, str) else score
    lbl = F.col(label_col)
    counts = (
        scored.select(*group_cols, s.cast("double").alias("score"), lbl.alias("_label"))
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(F.col("_label") == 1).cast("double").alias("pos"),
            F.count_if(F.col("_label") == 0).cast("double").alias("neg"),
        )
    )
    return stored(counts) if materialize else counts
