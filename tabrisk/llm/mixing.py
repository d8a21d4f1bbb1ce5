"""Mix sources to target weights by systematic sampling.

Each document of a source is expected the same number of times: the
source's target words over its words.  The expected copies are summed in a
fixed order, one random offset is added per source, and a document is
emitted once for every whole number its stretch of the sum crosses.  The
order goes up in size over every other document and back down over the rest:
the sample takes long and short documents in proportion, whatever the
offset adds on the way up it gives back on the way down, and the words taken
come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.text import word_count
from tabrisk.operators.positions import with_position
from tabrisk.session import stored


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most_copies: float) -> DataFrame:
    """Per source: ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``source_size``, one row per source.
    Sources in code-point order, NULL last, take ``weights`` in turn, from
    the start again when they run out.  They share ``share`` times all words
    by weight; no target exceeds ``most_copies`` times its source, and what a
    full source leaves goes to the others by weight.

    That is a common level: each target is the smaller of its ceiling and
    level x weight.  With sources in the order in which they fill up, the
    level is the first one that the next source's ceiling can hold.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sizes
        .withColumn("_weight", F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("_ceiling", F.col("source_size") * float(most_copies))
        .withColumn("_full_at", F.col("_ceiling") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(Window.partitionBy()) * float(share))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_ceiling").over(ahead), F.lit(0.0)))
                    / F.sum("_weight").over(rest))
    )
    fits = F.when(F.col("_full_at") >= F.col("_level"), F.col("_full_at"))
    level = F.min_by("_level", fits).over(Window.partitionBy())
    return ranked.select(
        *sizes.columns,
        F.coalesce(F.least("_ceiling", level * F.col("_weight")), F.col("_ceiling")).alias("target"))


def _copies(rate: Column, position: Column, offset: Column) -> Column:
    crossed = F.floor(rate * (position + 1) + offset) - F.floor(rate * position + offset)
    return F.least(crossed, F.ceil(rate)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...], share: float, most_copies: float = 2.0,
                seed: int = 17, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: the key, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``.  The same rows and seed give
    the same copies at any partitioning.  Documents without words count as
    size 0 and are sampled like the rest; NULL is a source of its own.
    """
    sized = stored(docs.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    targets = source_targets(sizes, weights, share, most_copies).withColumnRenamed("source", "_source")
    ranked = with_position(sized, ["source"], ["size", F.xxhash64(F.lit(seed), F.col(key)), key])
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), 11) / F.lit(float(2**53))
    rank = F.col("position")
    turn = F.when(rank % 2 == 0, F.floor(rank / 2)).otherwise(F.col("_rows") - 1 - F.floor(rank / 2))
    return joined.withColumn("copies", _copies(rate, turn, offset)).drop("position", "_rows")


def take_copies(docs: DataFrame, copies: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: every row of ``docs`` as many times as ``copies`` says, columns unchanged."""
    wanted = (copies.where("copies > 0").dropDuplicates([key])
              .select(F.col(key).alias("_key"), F.col("copies").cast("int").alias("_copies")))
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("_row"))
    return (
        rows.join(wanted, F.col(f"_row.{key}").eqNullSafe(F.col("_key")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("_row.*")
    )
