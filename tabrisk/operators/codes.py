"""Number codes for categories, kept as a table and applied by joining.

The most frequent category gets code 0, ties go by name, and one extra code
serves NULL and everything unseen.  Neither learning nor applying codes gathers
the categories anywhere, so a column may have any number of spellings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_codes(rows: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """``column_name``, ``category``, ``count`` and ``code`` for each of ``columns``.

    The row with a NULL category has the extra code.  With ``group_cols`` every group
    has codes of its own, learned from its rows alone.
    """
    groups = list(group_cols)
    one_each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in columns])
    counts = rows.select(*groups, F.inline(one_each)).groupBy(*groups, "column_name", "category").agg(
        F.count("*").alias("count"))
    if not groups:  # also a table without rows has the extra code
        nothing = rows.sparkSession.createDataFrame(
            [(c, None, 0) for c in columns], "column_name string, category string, count long")
        counts = counts.unionByName(nothing)
    by_count = Window.partitionBy(*groups, "column_name").orderBy(F.desc("count"), "category")
    known = counts.where("category is not null").withColumn("code", (F.row_number().over(by_count) - 1).cast("double"))
    extra = counts.groupBy(*groups, "column_name").agg(
        F.lit(None).cast("string").alias("category"), F.sum(F.when(F.col("category").isNull(), F.col("count")).otherwise(0)).alias("count"),
        F.count("category").cast("double").alias("code"))
    return known.unionByName(extra)


#: Codes up to this size go to every executor; more are joined by shuffling.
SMALL_CODES_BYTES = 32 << 20


def with_codes(rows: DataFrame, codes: DataFrame, columns: dict[str, str], group_cols: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the code of each column (key of ``columns``) under its new name (value).

    ``codes`` is a stored table of ``category_codes``, learned with the same ``group_cols``.
    """
    groups = list(group_cols)
    size = codes.agg(F.sum(F.coalesce(F.octet_length("category"), F.lit(0)) + 100)).first()[0] or 0
    for column, name in columns.items():
        own = codes.where(F.col("column_name") == column)
        known = own.where("category is not null").select(*groups, F.col("category").alias(column), F.col("code").alias("_known"))
        extra = own.where("category is null").select(*groups, F.col("code").alias("_extra"))
        rows = rows.join(F.broadcast(known) if size <= SMALL_CODES_BYTES else known, [*groups, column], "left")
        # One row per group, so this is small whatever the number of categories.
        rows = rows.join(F.broadcast(extra), groups, "left") if groups else rows.crossJoin(extra)
        rows = rows.withColumn(name, F.coalesce("_known", "_extra")).drop("_known", "_extra")
    return rows
