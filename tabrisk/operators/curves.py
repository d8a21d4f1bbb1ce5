"""Ranking metrics of scored tables: exact and binned AUC, ROC points, histograms.

All of them start from per-(group, distinct score) class counts -- a
partial-aggregated reduction of the scored rows -- and take running
totals with :mod:`tabrisk.operators.prefix`, so no group is ever sorted
inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.operators.prefix import DEFAULT_BUCKETS, _join_on, class_counts, running_totals, with_range_bucket


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str],
                     buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact AUC per group from (group, score, pos, neg); ties count one half.

    A negative at score s beats nothing, ties with the positives at s and
    loses to every positive above s, so
    ``AUC = sum(neg * (pos_above + pos/2)) / (P * N)``.  The sum is taken inside each
    range bucket first; a bucket's negatives then lose to all positives of the buckets
    above, so that the rows are shuffled once after they have their bucket.
    """
    groups = list(group_cols)
    bucketed = with_range_bucket(counts, groups, "score", buckets, store=False)
    inside = Window.partitionBy(*groups, "_bucket").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    pairs = F.col("neg") * (F.col("_reached") - F.col("pos") / F.lit(2.0))
    parts = bucketed.withColumn("_reached", F.sum("pos").over(inside)).groupBy(*groups, "_bucket").agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), F.sum(pairs).alias("_inside"))
    above = Window.partitionBy(*groups).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    agg = parts.withColumn("_above", F.coalesce(F.sum("_pos").over(above), F.lit(0.0))).groupBy(*groups).agg(
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"),
        F.sum(F.col("_inside") + F.col("_neg") * F.col("_above")).alias("_wins"))
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_wins") / (F.col("_p") * F.col("_n")))
    return agg.select(
        *groups,
        (F.col("_p") + F.col("_n")).cast("bigint").alias("n_rows"),
        F.col("_p").cast("bigint").alias("positives"),
        auc.alias("auc"),
    )


def exact_auc(scored: DataFrame, group_cols: Sequence[str], score: Column | str,
              label_col: str = "label", buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: n_rows, positives, and the exact area under the ROC curve.

    AUC is the share of (positive, negative) pairs where the positive scores
    higher, ties counting one half; NULL when a class is missing.
    """
    counts = class_counts(scored, group_cols, score, label_col)
    return auc_from_counts(counts, group_cols, buckets)


def binned_auc(scored: DataFrame, group_cols: Sequence[str], score: Column | str,
               label_col: str = "label", num_bins: int = 1000,
               buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """AUC from a ROC curve with at most ``num_bins`` thresholds per group.

    With ``num_bins`` or fewer distinct scores this is exact.  Otherwise the
    scores, in descending order, are cut where their mean share of both
    classes passes a multiple of ``2 / num_bins``; each run between two cuts
    becomes one tied block, and a score that lies across a cut has its own.
    The result is then at most ``1 / num_bins`` off, however rows are spread.
    """
    groups = list(group_cols)
    counts = class_counts(scored, groups, score, label_col).withColumn("_one", F.lit(1.0))
    ranked = running_totals(counts, groups, "score", ["_one", "pos", "neg"], descending=True, buckets=buckets)
    sizes = counts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    ranked = _join_on(ranked, sizes, groups)

    def cuts_passed(pos: Column, neg: Column) -> Column:
        share = F.try_divide(pos, F.col("_P")) + F.try_divide(neg, F.col("_N"))
        return F.coalesce(F.floor(share / 2 * F.lit(num_bins / 2)), F.lit(0))

    before = cuts_passed(F.col("cum_pos") - F.col("pos"), F.col("cum_neg") - F.col("neg"))
    across = (before < cuts_passed(F.col("cum_pos"), F.col("cum_neg"))).cast("int")
    block = F.when(F.col("_distinct") <= num_bins, F.col("cum__one").cast("bigint")).otherwise(2 * before + across)
    blocks = (
        ranked.withColumn("_block", block)
        .groupBy(*groups, "_block")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        # Higher blocks hold lower scores, so negate to keep "larger is better".
        .select(*groups, (-F.col("_block")).cast("double").alias("score"), "pos", "neg")
        # At most num_bins rows per group; stored once for its several consumers.
        .checkpoint(eager=True)
    )
    out = auc_from_counts(blocks, groups, buckets)
    return out.select(*groups, "n_rows", "auc")


def roc_curve(scored: DataFrame, group_cols: Sequence[str], score: Column | str,
              label_col: str = "label", drop_intermediate: bool = True,
              buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """ROC points per group: point_index, threshold, fpr, tpr.

    One candidate per distinct score in descending order (a row is positive
    when its score is at least the threshold).  With ``drop_intermediate``
    an interior candidate is dropped when both cumulative counts have zero
    second difference there, i.e. its step equals the next one.  The origin
    (threshold +Infinity) is point 0.  Groups lacking a class give no points.
    """
    groups = list(group_cols)
    counts = class_counts(scored, groups, score, label_col)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    ranked = running_totals(counts, groups, "score", ["pos", "neg"], descending=True,
                            with_next=True, buckets=buckets)
    ranked = _join_on(ranked, totals, groups).where((F.col("_P") > 0) & (F.col("_N") > 0))
    first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    last = F.col("next_pos").isNull()
    if drop_intermediate:
        changes = (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
        keep = first | last | changes
    else:
        keep = F.lit(True)
    # The kept points feed a second running total (their numbering) whose
    # consumers would each recompute the windows above; store them once.
    kept = ranked.where(keep).withColumn("_one", F.lit(1.0)).checkpoint(eager=True)
    numbered = running_totals(kept, groups, "score", ["_one"], descending=True, buckets=buckets)
    points = numbered.select(
        *groups,
        F.col("cum__one").cast("int").alias("point_index"),
        F.col("score").alias("threshold"),
        (F.col("cum_neg") / F.col("_N")).alias("fpr"),
        (F.col("cum_pos") / F.col("_P")).alias("tpr"),
    )
    origin = totals.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *groups,
        F.lit(0).cast("int").alias("point_index"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def curve_auc(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Trapezoid area under ROC points, plus the number of points per group.

    Each point is joined to its predecessor by (group, point_index - 1):
    an ordinary equi-join, so no group is gathered into one task.
    """
    groups = list(group_cols)
    prev = curve.select(
        *groups,
        (F.col("point_index") + 1).alias("point_index"),
        F.col("fpr").alias("_fpr0"),
        F.col("tpr").alias("_tpr0"),
    )
    steps = _join_on(curve, prev, groups + ["point_index"], how="left")
    area = (F.col("fpr") - F.col("_fpr0")) * (F.col("tpr") + F.col("_tpr0")) / F.lit(2.0)
    return steps.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.coalesce(F.sum(area), F.lit(0.0)).alias("auc"),
    )


def score_histogram(scored: DataFrame, group_cols: Sequence[str], value: Column | str,
                    bins: int = 30) -> DataFrame:
    """Equal-width histogram per group over the group's own min .. max.

    Bin b covers [lo + b*w, lo + (b+1)*w) with w = (max - min) / bins; the
    last bin also holds the maximum, and a constant group spans its value
    +/- 0.5.  Empty bins are listed with count 0.
    """
    groups = list(group_cols)
    v = F.col(value) if isinstance(value, str) else value
    values = scored.select(*groups, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranges = values.groupBy(*groups).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    same = F.col("_min") == F.col("_max")
    ranges = ranges.select(
        *groups,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    )

    def edge(b: Column) -> Column:
        step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
        return F.when(b == bins, F.col("_hi")).otherwise(b.cast("double") * step + F.col("_lo"))

    located = _join_on(values, ranges, groups)
    guess = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(float(bins)))
    guess = F.least(F.greatest(guess.cast("int"), F.lit(0)), F.lit(bins - 1))
    located = located.withColumn("_b", guess)
    located = located.withColumn(
        "_b", F.when(F.col("_v") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    located = located.withColumn(
        "_b",
        F.when((F.col("_b") < bins - 1) & (F.col("_v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
        .otherwise(F.col("_b")),
    )
    counted = located.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select(*groups, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_b"))
    out = _join_on(grid, counted, groups + ["_b"], how="left")
    return out.select(
        *groups,
        F.col("_b").cast("int").alias("bin"),
        edge(F.col("_b")).alias("bin_lower"),
        edge(F.col("_b") + 1).alias("bin_upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
