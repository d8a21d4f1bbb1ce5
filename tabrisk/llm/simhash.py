"""SimHash fingerprints of documents, and search by Hamming distance.

Every run of five words is a term.  Its hash votes on each bit of the
fingerprint, for a one or against it, once per occurrence; the sign of the sum
is the bit.  Texts that share most of their terms differ in few bits.

The votes for eight bits ride in one 64-bit sum, and all sums are made where
the text is read, so fingerprints need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.text import SPACE, small_or_shuffled, whole_text

BITS = 128
SHINGLE_WORDS = 5
_DIGITS = BITS // 4
#: The lowest bit of each 8-bit lane, and how many terms such lanes can count in a signed sum.
_LANES = 0x0101010101010101
_BLOCK = 127

#: Texts whose sets of five-word runs are 75% alike differ in 22 bits on average,
#: with a standard deviation of 4.3; this is two deviations more.
NEAR_BITS = 31
#: Up to this many queries (some 50 MB) go to every executor; more are dealt out in parts.
MOST_BROADCAST = 1_000_000


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once for each row.

    A column of its own would not do: Spark may move its expression into the
    function that reads it, which then splits the text again for every word.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _terms(words: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one term."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last),
                       lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(SHINGLE_WORDS)]))


def _votes(terms: Column) -> Column:
    """For each block of terms, 16 sums in which every bit of both hashes has a lane of 8 bits."""
    def add(sums: Column, term: Column) -> Column:
        halves = (term, F.xxhash64(term))
        return F.struct(*[
            (sums[f"v{8 * half + at}"] + F.shiftrightunsigned(halves[half], at).bitwiseAND(F.lit(_LANES))).alias(f"v{8 * half + at}")
            for half in (0, 1) for at in range(8)])

    none = F.struct(*[F.lit(0).cast("long").alias(f"v{i}") for i in range(16)])
    return F.transform(
        F.sequence(F.lit(1), F.size(terms), F.lit(_BLOCK)),
        lambda start: F.aggregate(F.slice(terms, start, F.lit(_BLOCK)), none, add,
                                  lambda sums: F.array(*[sums[f"v{i}"] for i in range(16)])))


def _bits(votes: Column, terms: Column, half: int) -> Column:
    """One half of the fingerprint, the bits for which more than half of the terms vote, as 16 hex digits."""
    def with_bit(found: Column, bit: Column) -> Column:
        ones = F.aggregate(votes, F.lit(0).cast("long"), lambda total, block: total + F.call_function(
            "shiftrightunsigned", F.get(block, 8 * half + bit % 8), bit - bit % 8).bitwiseAND(F.lit(255)))
        return F.when(2 * ones > terms, found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(found)

    return F.lpad(F.hex(F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)), 16, "0")


def fingerprint_texts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``texts`` with ``fingerprint`` (32 hex digits) in place of the text column.

    The fingerprint depends on the words and their order alone.  All texts
    without words, NULL included, share one.  Repeated rows stay repeated, and an
    empty table gives an empty one.
    """
    words = F.split(F.btrim(whole_text(f"`{text}`"), F.lit(" \t\n\x0b\f\r")), SPACE)
    fingerprint = _once(words, lambda found: _once(_terms(found), lambda terms: _once(_votes(terms), lambda votes: F.concat(
        *[_bits(votes, F.size(terms), half) for half in (0, 1)]))))
    return texts.select(*[F.col(f"`{c}`") for c in texts.columns if c not in (text, "fingerprint")],
                        fingerprint.alias("fingerprint"))


def hamming(a: str, b: str) -> Column:
    """In how many bits two fingerprint columns differ."""
    def part(column: str, at: int) -> Column:
        return F.conv(F.substring(column, at, 8), 16, 10).cast("long")

    return reduce(lambda x, y: x + y,
                  [F.bit_count(part(a, at).bitwiseXOR(part(b, at))) for at in range(1, _DIGITS, 8)])


def likeness(a: str, b: str) -> Column:
    """Estimated cosine, 0 to 1, of the texts behind two fingerprints: 1 when equal, near 0 when unrelated."""
    return F.greatest(F.cos(hamming(a, b) * F.lit(3.141592653589793 / BITS)), F.lit(0.0))


def _tables(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Each distinct fingerprint once per table, led by that table's block of digits."""
    edges = [_DIGITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = [F.struct(F.lit(i).alias("table"), F.substring("fingerprint", start + 1, stop - start).alias("lead"))
              for i, (start, stop) in enumerate(zip(edges, edges[1:]))]
    return (fingerprints.select("fingerprint").distinct()
            .withColumn("blocks", F.array(*blocks))
            .select("fingerprint", "blocks", F.explode("blocks").alias("block")))


def find_within(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) of distinct fingerprints within ``radius`` bits.

    Both inputs have a ``fingerprint`` column.  Two fingerprints that differ in
    at most ``radius`` bits agree on one of radius + 1 blocks, so only those
    that share a block are compared, in the first table where they do.
    """
    if not 0 <= radius < _DIGITS:
        raise ValueError(f"radius must be 0 to {_DIGITS - 1}")
    left = _tables(queries, radius).withColumnsRenamed({"fingerprint": "query", "blocks": "query_blocks"})
    first_shared = F.array_position(
        F.zip_with("query_blocks", "blocks", lambda a, b: a == b), F.lit(True)) == F.col("block.table") + 1
    return (
        left.join(_tables(fingerprints, radius), "block")
        .where(first_shared)
        .select("query", "fingerprint", hamming("query", "fingerprint").alias("distance"))
        .where(F.col("distance") <= radius)
    )


def _halves(fingerprints: DataFrame, high: str, low: str) -> DataFrame:
    """Each distinct fingerprint as two longs."""
    return fingerprints.where("fingerprint is not null").select(*[
        F.conv(F.substring("fingerprint", start, 16), 16, -10).cast("long").alias(name)
        for name, start in ((high, 1), (low, 17))]).distinct()


def find_near(queries: DataFrame, fingerprints: DataFrame, radius: int = NEAR_BITS) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) of distinct fingerprints within ``radius`` bits.

    The blocks of ``find_within`` shrink as the radius grows, until most
    fingerprints share one.  For such a radius every query is compared with every
    fingerprint, so that none is missed.  It pays to have few queries: they go to
    every executor, and the fingerprints stay where they are.
    """
    high, low = (F.col(f"query_{half}").bitwiseXOR(F.col(half)) for half in ("high", "low"))
    distance = F.bit_count(high) + F.bit_count(low)

    def text(high: str, low: str) -> Column:
        return F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (high, low)])

    return (
        _halves(fingerprints, "high", "low")
        .join(small_or_shuffled(_halves(queries, "query_high", "query_low"), MOST_BROADCAST), distance <= radius)
        .select(text("query_high", "query_low").alias("query"), text("high", "low").alias("fingerprint"),
                distance.alias("distance"))
    )
