"""Near duplicates by an inverted join over MinHash signatures.

Two texts are linked when their sets of five-word runs are at least 75%
alike (Jaccard), and a group is everything that links connect.

1. Each set becomes a signature of 40 minima; two sets agree on a
   coordinate with a chance equal to their likeness.
2. Documents are posted under their coordinate-value pairs.  Two that agree on
   18 of 40 coordinates must meet under one of the rarest values of both (all
   but 17 of those that anyone shares), so only those are posted, and what many
   documents have in common is skipped.  A pair exactly 75% alike agrees on
   fewer about once in 81,000 times.  Agreements are not counted pair by pair:
   every pair that meets goes on, and the sets themselves decide.
3. Under each value, every document is compared with the most typical one
   there, not with all others.  That joins a group of thousands of copies in
   as many comparisons.  Only documents that are still apart are then
   compared with each other.
4. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.components import connected_components
from tabrisk.llm.text import small_or_shuffled
from tabrisk.session import stored

SHINGLE_WORDS = 5
COORDINATES = 40
LEAST_MATCHES = 18
#: Up to this many identifiers (some 50 MB) go to every executor; more are joined by a shuffle.
MOST_BROADCAST_IDS = 2_000_000
_BLOCK = 1 << 16

_random = np.random.default_rng(20)
_WORD_FACTORS = _random.integers(0, 2**64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_FACTORS = _random.integers(0, 2**64, COORDINATES, np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**64, COORDINATES, np.uint64)


class WordHashes(dict):
    """Word -> 64-bit hash, worked out once per word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all five-word runs; a shorter text is one run."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE_WORDS + 1) if words else 0
    total = np.full(runs, len(words) if len(words) < SHINGLE_WORDS else 0, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS[:len(words)]):
        total += values[i:i + runs] * factor
    total ^= total >> np.uint64(32)
    total *= np.uint64(0x9E3779B97F4A7C15)
    total ^= total >> np.uint64(29)
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's permutation over a non-empty set."""
    blocks = [(shingles[i:i + _BLOCK, None] * _FACTORS + _SHIFTS).min(axis=0)
              for i in range(0, len(shingles), _BLOCK)]
    return np.min(blocks, axis=0)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def signatures(docs: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` of the whole set and ``signature`` (empty for an empty set)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, signed = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signed.append(signature(shingles) if len(shingles) else shingles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(signed)],
                names=["id", "n_shingles", "digest", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, digest binary, signature array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and its sorted ``shingles``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), hashes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(sets)], names=["id", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(read, f"id {kind}, shingles array<long>")


def postings(signed: DataFrame) -> DataFrame:
    """The coordinate-value pairs under which each document can meet a match.

    ``signed`` has distinct sets.  Values that only one document has are left
    out, and of the rest each document keeps all but its 17 most frequent.
    ``weight`` is how often the document's values occur in all: the higher,
    the more typical it is of its neighbours.
    """
    values = signed.where("n_shingles > 0").select("id", "n_shingles", "signature", F.posexplode("signature").alias("at", "value"))
    slim = values.select("id", "at", "value")
    shared = slim.groupBy("at", "value").agg(F.count("*").alias("n")).where("n > 1")
    mine = Window.partitionBy("id")
    return (
        slim.join(shared, ["at", "value"])
        .withColumn("rank", F.row_number().over(mine.orderBy("n", "at")))
        .withColumn("kept", F.count("*").over(mine) - LEAST_MATCHES + 1)
        .withColumn("weight", F.sum("n").over(mine))
        .where("rank <= kept")
        .select("id", "at", "value", "weight")
    )


def _can_link(n: Column, other_n: Column, common: Column, other_common: Column) -> Column:
    """Whether sets of these sizes can be 75% alike if they share no more than either ``common``.

    75% of the union is the same as 3/7 of both sizes together.
    """
    return 7 * F.least(common, other_common) >= 3 * (n + other_n)


def _members(docs: DataFrame, posted: DataFrame) -> DataFrame:
    """The posted documents: ``id``, ``n`` (set size), ``shingles`` and how many are ``common``.

    Only runs that another posted document has too can count towards a link.
    Documents that share less than 75% of their own set can have none and are
    left out.
    """
    ids = posted.select("id").distinct()
    sets = stored(shingle_sets(docs.join(small_or_shuffled(ids, MOST_BROADCAST_IDS), "id")))
    # Half of each hash is enough here: a collision can only raise the count, which stays an upper bound.
    runs = sets.select("id", F.explode("shingles").alias("run")).select("id", F.shiftright("run", 32).cast("int").alias("run"))
    common = runs.groupBy("run").agg(F.count("*").alias("holders")).where("holders > 1").select("run")
    shared = runs.join(common, "run").groupBy("id").agg(F.count("*").alias("common"))
    sized = sets.select("id", F.size("shingles").alias("n"), "shingles").join(shared, "id")
    return sized.where("4 * common >= 3 * n")


def _overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) with the size of their sets' intersection and whether that makes a link."""
    def side(name: str) -> DataFrame:
        return members.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"),
                              F.col("shingles").alias(f"set_{name}"))

    both = F.size(F.array_intersect("set_a", "set_b"))
    measured = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", both.alias("both"))
    linked = F.col("both") * 100 >= 75 * (F.col("n_a") + F.col("n_b") - F.col("both"))
    return measured.select("a", "b", "both", linked.alias("linked"))


def _still_apart(posted: DataFrame, members: DataFrame, measured: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that can still be linked.

    Every document has a hub, the typical document that most others were compared
    with, so that the copies of one original have the same.  Two documents of one hub have in common what both share with the hub, and what they
    share besides.  So either the first part can be enough, or they must share a
    run that the hub lacks, and few copies have the same edit.
    """
    compared = measured.groupBy("b").agg(F.count("*").alias("spokes"))
    nearest = measured.join(compared, "b").groupBy(F.col("a").alias("id")).agg(
        F.max(F.struct("spokes", F.col("b").alias("hub"), "both")).alias("nearest"))
    joined = connected_components(measured.where("linked").select("a", "b"))
    placed = stored(
        members.select("id", "n", "common").join(joined, "id", "left").join(nearest, "id", "left")
        .select("id", "n", "common", F.coalesce("component", "id").alias("component"),
                F.coalesce("nearest.hub", "id").alias("hub"), F.coalesce("nearest.both", "n").alias("inside")))

    def meet(rows: DataFrame, met: list[str], possible: Column) -> DataFrame:
        names = ["id", "n", "common", "component", "hub_id", "inside"]
        left, right = (rows.select(*met, *[F.col(c).alias(f"{c}_{x}") for c in names]) for x in "ab")
        pairs = left.join(right, met).where((F.col("component_a") < F.col("component_b")) & possible)
        return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))

    def can_link(common: str) -> Column:
        return _can_link(F.col("n_a"), F.col("n_b"), F.col(f"{common}_a"), F.col(f"{common}_b"))

    met = ["at", "value"]
    grouped = posted.select("id", *met).join(placed, "id").withColumn("hub_id", F.col("hub"))
    mixed = grouped.groupBy(*met).agg(F.min("component").alias("first"), F.max("component").alias("last"))
    apart = stored(grouped.join(mixed.where("first < last").select(*met), met))
    by_hub = F.when(F.col("hub_id_a") == F.col("hub_id_b"), can_link("inside")).otherwise(can_link("common"))

    hubs = members.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    edits = (
        members.select("id", "shingles").join(apart.drop(*met).distinct(), "id").join(hubs, "hub")
        .withColumn("run", F.explode(F.array_except("shingles", "hub_shingles")))
        .drop("shingles", "hub_shingles")
    )
    return meet(apart, met, by_hub).union(meet(edits, ["hub", "run"], can_link("common"))).distinct()


def near_duplicate_links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) between distinct sets that connect every group of near duplicates.

    ``docs`` has ``id`` and ``text``, ``signed`` one document's signature per distinct set.
    """
    posted = stored(postings(signed))
    members = stored(_members(docs, posted))
    sized = stored(posted.join(members.select("id", "n", "common"), "id"))
    met = ["at", "value"]

    # Everyone under a value against the most typical document there: an original has more of
    # what its copies share, in its signature and in its whole set, than any edited copy.
    typical = sized.groupBy(*met).agg(F.max(F.struct(
        (F.col("weight") * F.col("common") / F.col("n")).alias("typical"), "id", "n", "common")).alias("hub"))
    spokes = sized.join(typical, met).where(
        (F.col("id") != F.col("hub.id")) & _can_link(F.col("n"), F.col("hub.n"), F.col("common"), F.col("hub.common")))
    measured = stored(_overlaps(spokes.select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct(), members))
    late = _overlaps(_still_apart(sized, members, measured), members)
    return measured.union(late).where("linked").select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest identifier that links reach, and that
    document is the one kept.  A text without words (NULL included) is linked
    with nothing.  Rows that repeat an identifier share its group.  Rows
    without an identifier are kept and have no group.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    known = rows.where("id is not null")
    signed = stored(signatures(rows))
    filled = signed.where("n_shingles > 0 and id is not null")
    # Equal sets are one document from here on: the smallest identifier stands for all.
    distinct = stored(filled.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    groups = connected_components(near_duplicate_links(known, distinct))
    placed = distinct.select("digest", F.col("id").alias("leader")).join(
        groups.withColumnRenamed("id", "leader"), "leader", "left")
    by_digest = placed.select("digest", F.coalesce("component", "leader").alias("component"))
    empty = F.col("n_shingles") == 0
    return (
        signed.select("id", "n_shingles", "digest").join(by_digest, "digest", "left")
        .withColumn("component_id", F.when(empty, F.col("id")).otherwise(F.col("component")))
        .select(F.col("id").alias(key), "n_shingles", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
                F.col("id").eqNullSafe(F.when(F.col("id").isNotNull(), F.col("component_id"))).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group, columns unchanged.

    An identifier on several rows goes only if every one of them is a duplicate.
    """
    judged = near_duplicates(docs, key, text).groupBy(F.col(key).alias("_id")).agg(F.bool_or("kept").alias("_kept"))
    dropped = judged.where("not _kept").select("_id")
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    return rows.join(dropped, F.col(f"row.{key}") == F.col("_id"), "left_anti").select("row.*")
