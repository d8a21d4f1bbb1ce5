"""Table profiles: shape, numeric summaries, missing counts, class counts, previews.

Each profile is one aggregation pass (partial aggregation on every
partition, a tiny final merge) followed by an ``inline`` that turns the
one-row result into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.derive import is_missing

SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "max")


def table_shape(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, n_rows, n_columns: one row per column."""
    fields = df.schema.fields
    per_column = F.array(*[
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
        )
        for i, f in enumerate(fields)
    ])
    return (
        df.agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.inline(per_column), "n_rows", F.lit(len(fields)).cast("int").alias("n_columns"))
    )


def summary_aggregates(cols: Sequence[str]) -> list[Column]:
    """``<column>__<statistic>`` for each column and each of ``SUMMARY_STATISTICS``."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    return aggs


def describe_numeric(df: DataFrame, cols: Sequence[str],
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, as doubles (count as bigint).

    NULLs are skipped; NaN counts as a value and makes mean, stddev and max
    NaN while min ignores it unless every value is NaN.  The stddev of a
    single value is NULL.  With ``group_cols`` there is one row per group
    and column.
    """
    groups = list(group_cols)
    base = df.groupBy(*groups).agg(*summary_aggregates(cols)) if groups else df.agg(*summary_aggregates(cols))
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return base.select(*groups, F.inline(rows))


def missing_counts(df: DataFrame, cols: Sequence[str],
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows whose value is NULL (or NaN for float columns), per column, in one pass.

    With ``group_cols``, also the number of rows in each group.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    groups = list(group_cols)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(c, types[c])).alias(f"{c}__missing") for c in cols
    ]
    base = df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__missing").alias("missing"))
        for c in cols
    ])
    return base.select(*groups, F.col("__rows").alias("rows"), F.inline(rows))


def label_distribution(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per distinct label, NULL as its own class."""
    return df.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def ordered_preview(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ascending key order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def outcome_rates(df: DataFrame, group_cols: Sequence[str], label_col: str = "label",
                  with_bad: bool = True) -> DataFrame:
    """Per group: applications, good (label 1), optionally bad (label 0), good_rate."""
    lbl = F.col(label_col)
    aggs = [F.count(F.lit(1)).alias("applications"), F.count_if(lbl == 1).alias("good")]
    if with_bad:
        aggs.append(F.count_if(lbl == 0).alias("bad"))
    out = df.groupBy(*group_cols).agg(*aggs)
    return out.withColumn("good_rate", F.col("good") / F.col("applications"))
