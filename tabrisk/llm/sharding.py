"""Assign rows to shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone: no ring
table is kept, and growing from n to n + 1 shards moves about 1/(n + 1) of
the rows, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.text import whole_text
from tabrisk.operators.positions import with_position
from tabrisk.session import stored

#: Jumps tried before the full-length walk; a key needs about ln(shards) of them.
_USUAL_JUMPS = 16


def jump_shard(key: str, shards: int) -> Column:
    """The shard, 0 .. shards-1, of column ``key``.  All NULL keys share one shard.

    The key visits an increasing row of shard numbers.  From shard b it
    jumps to floor((b + 1) / u), where u is the key's next draw from (0, 1],
    and it lives in the last shard it visits below ``shards``.  Growing the
    range only lengthens the walk, hence the consistency.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, step: Column) -> Column:
        # 53 hash bits are exact in a double; + 1 keeps the draw above 0.
        draw = (F.shiftrightunsigned(F.xxhash64(F.col(key), step), 11) + 1) / F.lit(float(2**53))
        target = F.floor(F.least((at["next"] + 1) / draw, F.lit(float(shards))))
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(at["next"].alias("shard"), target.cast("long").alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, jump)
    if shards <= _USUAL_JUMPS:
        return usual["shard"].cast("int")
    # Each jump moves on by at least one shard, so ``shards`` jumps always end the walk.
    full = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)
    return F.when(usual["next"] >= shards, usual["shard"]).otherwise(full["shard"]).cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id",
                    text: str = "text", row_overhead: int = 16) -> DataFrame:
    """One row per document: its shard, its slot there, its size and its text's CRC-32.

    ``grown_shard`` is where the row would live with one more shard.  Slots
    run from 0 without gaps in key order.  A NULL text has size
    ``row_overhead`` and the CRC-32 of no bytes.  Rows that repeat a key
    share its shard and get slots of their own.
    """
    body = whole_text(text)
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + row_overhead).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shard(key, shards).alias("shard"),
        jump_shard(key, shards + 1).alias("grown_shard"),
    )
    return with_position(stored(placed), ["shard"], [key], "slot")


def write_shards(docs: DataFrame, shards: int, path: str, key: str = "doc_id") -> None:
    """Write whole rows as Parquet, one ``_shard=N`` folder per shard, to a new ``path``."""
    (docs.withColumn("_shard", jump_shard(key, shards))
     .write.partitionBy("_shard").parquet(path))
