"""Remove every passage of 100 bytes or more that occurred earlier in the corpus.

A suffix array over the whole corpus would not fit anywhere, so only text that
can repeat is sorted, in small shards:

1. Of the 32-byte strings in each 100-byte window the one with the smallest
   hash is the window's anchor.  Equal windows have equal anchors, so they can
   only meet under the same one.  Neighbouring windows with one anchor form a
   segment.
2. Segments equal as a whole need no sorting: all but the first are removed.
3. Where different segments share an anchor (a passage begins or ends there),
   their first occurrences go to a shard.  Those that agree on too little
   around the anchor are left out.  The suffix array of the rest puts equal
   windows next to each other, the common prefixes tell how far they agree, and all but
   the earliest are removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.suffix_array import common_prefixes, suffix_array
from tabrisk.llm.text import small_or_shuffled, whole_text
from tabrisk.session import stored

LENGTH = 100
GRAM = 32
SHARD_BYTES = 1 << 20
#: A task passes its segments on once it holds this many (some 15 MB).
MOST_SEGMENTS = 50_000
#: Up to this many documents' segment lists (some 100 MB) go to every executor; more are joined by a shuffle.
MOST_BROADCAST = 200_000

#: Around an anchor, the strings compared before sorting begin this far apart.
_SIDE_STEP = (LENGTH - GRAM) // 4
_CORE = LENGTH - _SIDE_STEP

_POSITION_BITS = 20
_BLOCK = 1 << (_POSITION_BITS - 1)
_BYTES = np.random.default_rng(9).integers(0, 2**64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position, doubling the length step by step."""
    hashes, size, factor = _BYTES[data], 1, 0x100000001B3
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % 2**64
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def segments(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(anchor, start, size) of each run of windows with one anchor; every window is in exactly one."""
    data = np.frombuffer(text, np.uint8)
    for block in range(0, len(data) - LENGTH + 1, _BLOCK):
        hashes = _gram_hashes(data[block:block + _BLOCK + LENGTH - 1])
        # Position in the low bits: of equal hashes the leftmost is the smallest.
        least = (hashes >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | np.arange(len(hashes), dtype=np.uint64)
        size, wanted = 1, LENGTH - GRAM + 1
        while size < wanted:
            step = min(size, wanted - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        sizes = np.diff(np.append(starts, len(least))) + LENGTH - 1
        anchors = hashes[least[starts] & np.uint64((1 << _POSITION_BITS) - 1)].view(np.int64)
        yield from zip(anchors.tolist(), (starts + block).tolist(), sizes.tolist())


def _digest(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _segment_counts(rows: DataFrame, kind: str) -> DataFrame:
    """``anchor``, ``segment`` (digest), ``first_id`` and ``n``, combined within each run of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], list] = {}

            def taken() -> pa.RecordBatch:
                digests, anchors = zip(*found) if found else ((), ())
                owners, counts = zip(*found.values()) if found else ((), ())
                return pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), pa.array(digests, pa.int64()),
                     pa.array(owners, batch.schema.field("id").type), pa.array(counts, pa.int64())],
                    names=["anchor", "segment", "first_id", "n"])

            for owner, body in zip(batch.column("id"), batch.column("body")):
                owner, body = owner.as_py(), body.as_py()
                for anchor, start, size in segments(body):
                    seen = found.setdefault((_digest(body[start:start + size]), anchor), [owner, 0])
                    seen[0], seen[1] = min(seen[0], owner), seen[1] + 1
                    if len(found) >= MOST_SEGMENTS:
                        yield taken()
                        found.clear()
            yield taken()

    return rows.mapInArrow(count, f"anchor long, segment long, first_id {kind}, n long")


def _segment_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Every segment: ``segment``, ``id``, ``start``, ``size`` and whether this text had it before (``again``)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []

            def taken() -> pa.RecordBatch:
                digests, at, starts, sizes, again = zip(*out) if out else [()] * 5
                return pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.int64()), batch.column("id").take(pa.array(at, pa.int64())),
                     pa.array(starts, pa.int32()), pa.array(sizes, pa.int32()), pa.array(again, pa.bool_())],
                    names=["segment", "id", "start", "size", "again"])

            for at, body in enumerate(batch.column("body")):
                body, seen = body.as_py(), set()
                for _, start, size in segments(body):
                    digest = _digest(body[start:start + size])
                    out.append((digest, at, start, size, digest in seen))
                    seen.add(digest)
                    if len(out) >= MOST_SEGMENTS:
                        yield taken()
                        out.clear()
            yield taken()

    return rows.mapInArrow(read, f"segment long, id {kind}, start int, size int, again boolean")


def may_repeat(pieces: list[tuple]) -> list[tuple]:
    """The pieces (anchor, id, start, bytes) that can share a window with another one, without their anchor.

    A window that two pieces share holds the anchor and, on its two sides
    together, 68 more bytes.  Whatever the sides, it then also holds one of four
    83-byte strings around the anchor, so a piece that shares none of them is left out.
    """
    if not pieces:
        return []
    sizes = np.fromiter((len(body) for *_, body in pieces), np.int64, len(pieces))
    hashes = _gram_hashes(np.frombuffer(b"".join(body for *_, body in pieces), np.uint8)).view(np.int64)
    wanted = np.repeat(np.fromiter((anchor for anchor, *_ in pieces), np.int64, len(pieces)), sizes)
    starts = np.cumsum(sizes) - sizes
    found = np.flatnonzero(hashes == wanted[:len(hashes)])
    anchored = found[np.searchsorted(found, starts)] - starts  # the leftmost in each piece
    strings = []
    for (anchor, *_, body), at in zip(pieces, anchored.tolist()):
        begins = [(left, at - left) for left in range(0, LENGTH - GRAM, _SIDE_STEP)]
        strings.append([(anchor, left, body[begin:begin + _CORE]) for left, begin in begins
                        if 0 <= begin <= len(body) - _CORE])
    holders = Counter(chain.from_iterable(strings))
    return [tuple(piece) for (_, *piece), mine in zip(pieces, strings) if any(holders[s] > 1 for s in mine)]


def repeated_windows(pieces: list[tuple]) -> Iterator[tuple]:
    """(id, start, size) of all text in windows that repeat an earlier one, from pieces (id, start, bytes)."""
    if not pieces:
        return
    bodies = [np.append(np.frombuffer(body, np.uint8).astype(np.int64) + 1, 0) for *_, body in pieces]
    text = np.concatenate(bodies)
    array = suffix_array(text, 257)
    # Neighbours in sorted order that agree on a whole window are in one run.
    run = np.cumsum(common_prefixes(text, array)[array] < LENGTH)

    ends = np.cumsum([len(body) for body in bodies]) - 1
    piece = np.searchsorted(ends, array)
    fits = array + LENGTH <= ends[piece]  # else the window would go on into the next piece
    run, piece, at = run[fits], piece[fits], array[fits]
    ids = sorted({owner for owner, *_ in pieces})
    ranks = {owner: rank for rank, owner in enumerate(ids)}
    owner = np.array([ranks[owner] for owner, *_ in pieces])[piece]
    start = np.array([start + len(body) for _, start, body in pieces])[piece] - ends[piece] + at

    order = np.lexsort((start, owner, run))
    run, owner, start = run[order], owner[order], start[order]
    earliest = np.searchsorted(run, run)
    repeats = (owner != owner[earliest]) | (start != start[earliest])
    owner, start = owner[repeats], start[repeats]
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    # Windows of one document that overlap or touch make one span.
    breaks = np.flatnonzero((owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + LENGTH)) + 1
    firsts, lasts = np.append(0, breaks), np.append(breaks, len(start)) - 1
    if len(start):
        for rank, begin, last in zip(owner[firsts].tolist(), start[firsts].tolist(), start[lasts].tolist()):
            yield ids[rank], begin, last - begin + LENGTH


def _joined(spans: list[tuple]) -> list[tuple]:
    """Overlapping and touching spans (id, start, size) as one."""
    out: list[list] = []
    for owner, start, size in sorted(spans):
        if out and out[-1][0] == owner and start <= out[-1][1] + out[-1][2]:
            out[-1][2] = max(out[-1][2], start + size - out[-1][1])
        else:
            out.append([owner, start, size])
    return out


def _sorted_shards(edges: DataFrame, kind: str) -> DataFrame:
    """Repeats among segments that share an anchor; ``edges`` has anchor, id, start and body."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            spans = list(repeated_windows(may_repeat(pieces)))
            ids, starts, sizes = zip(*spans) if spans else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())],
                names=["id", "start", "size"])

        pieces, held, last, id_type = [], 0, None, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for piece in zip(*(column.to_pylist() for column in batch.columns)):
                if held >= SHARD_BYTES and piece[0] != last:
                    yield result(pieces, id_type)
                    pieces, held = [], 0
                pieces.append(piece)
                held, last = held + len(piece[3]), piece[0]
        if pieces:
            yield result(pieces, id_type)

    by_anchor = edges.select("anchor", "id", "start", "body").repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(solve, f"id {kind}, start int, size int")


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``start`` and ``size`` in bytes of repeated text; spans of a document may overlap.

    Every byte of a 100-byte string that starts earlier too (in a document with a
    smaller identifier, or before it in the same one) is in a span.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), whole_text(text).cast("binary").alias("body"))
    rows = rows.where(F.octet_length("body") >= LENGTH)
    # Partitioned by anchor alone, both the segments and their anchors are complete in one task.
    kinds = _segment_counts(rows, kind).repartition("anchor").groupBy("anchor", "segment").agg(
        F.min("first_id").alias("first_id"), F.sum("n").alias("n"))
    together = Window.partitionBy("anchor")
    wanted = (
        kinds.withColumn("kinds", F.count("*").over(together))
        .where("n > 1 or kinds > 1")
        .select("segment", "first_id", F.when(F.col("kinds") > 1, F.col("anchor")).alias("anchor"))
    )
    found = _segment_rows(rows, kind).join(wanted, "segment")
    repeat = F.col("again") | (F.col("id") > F.col("first_id"))
    found = stored(
        found.select("id", "start", "size", repeat.alias("repeat"), "anchor")
        .where("repeat or anchor is not null"))
    whole = found.where("repeat").select("id", "start", "size")

    edges = found.where("not repeat").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "start", "size")).alias("edges"))
    bodies = rows.join(small_or_shuffled(stored(edges), MOST_BROADCAST), "id")
    pieces = bodies.select("id", "body", F.explode("edges").alias("edge")).select(
        "edge.anchor", "id", "edge.start", F.expr("substring(body, edge.start + 1, edge.size)").alias("body"))
    return whole.union(_sorted_shards(pieces, kind))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``n_bytes``, the ``kept`` bytes and the number of runs cut out, ``n_spans``.

    A NULL text is empty.  Texts under 100 bytes and rows without an identifier
    stay whole.  Rows that repeat identifier and text count as one document and get
    the same result; an identifier must not stand for different texts.
    """
    kind = docs.schema[key].dataType.simpleString()
    spans = repeated_spans(docs, key, text).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    rows = docs.select(F.col(key).alias("_id"), whole_text(text).cast("binary").alias("body"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, sizes = [], [], []
            for body, starts, lengths in zip(*(batch.column(c) for c in ("body", "starts", "sizes"))):
                body = body.as_py()
                spans = _joined([(0, *span) for span in zip(starts.as_py() or (), lengths.as_py() or ())])
                stops = [0, *(start + size for _, start, size in spans)]
                kept.append(b"".join(body[a:b] for a, b in zip(stops, [*(s[1] for s in spans), len(body)])))
                counts.append(len(spans))
                sizes.append(len(body))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                names=[key, "n_bytes", "n_spans", "kept"])

    joined = rows.join(spans, F.col("_id") == F.col("id"), "left").select("_id", "body", "starts", "sizes")
    return joined.mapInArrow(cut, f"`{key}` {kind}, n_bytes long, n_spans long, kept binary")
