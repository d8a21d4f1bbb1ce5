"""Pack tokenised documents into fixed-length training sequences.

Pieces are placed longest first, each into the open sequence with the least
room that still holds it (best-fit decreasing).  Sequences are kept by the
room they have left, under a segment tree, so the tightest fit is found in
time logarithmic in the sequence length.

Packing works on lengths alone, in groups of some tens of thousands of
pieces dealt at random: each group is one small task whatever the size of
the corpus, and wastes at most about one sequence.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.bpe import token_encoder
from tabrisk.session import stored

#: How this vocabulary cuts a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space on which the encoder's pattern could run out of stack.
_LONG_SPACE = re.compile(r"\s{10000}")

PIECES_PER_GROUP = 50_000

_encoders: dict[tuple, object] = {}


def added_tokens(vocabulary: str) -> dict[str, int]:
    """Markers such as an end-of-text sign, which have one id wherever they stand in a text.

    A rank file cannot hold them.  They are in the tokenizer definition beside
    it, of the same name but ending in ``.json``; without one there are none.
    """
    definition = os.path.splitext(vocabulary)[0] + ".json"
    if not os.path.exists(definition):
        return {}
    with open(definition, encoding="utf-8") as file:
        tokens = json.load(file).get("added_tokens") or []
    for token in tokens:
        if token.get("single_word") or token.get("lstrip") or token.get("rstrip"):
            raise ValueError(f"{definition}: {token['content']!r} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in tokens}


def _encoder(ranks: bytes, added: dict[str, int]):
    """One encoder per Python worker and vocabulary; building it takes a moment."""
    key = (zlib.crc32(ranks), *added.items())
    if key not in _encoders:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        _encoders[key] = tiktoken.Encoding(
            "corpus", pat_str=SPLIT, special_tokens=added,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    return _encoders[key]


def _long_space_ids(ranks: bytes, added: dict[str, int], text: str) -> list[int]:
    """The ids of a text whose white space is too long for the encoder's pattern: the same ones, found more slowly."""
    encoder = token_encoder(ranks)
    if not added:
        return [x for _, ids in encoder.encode([text]) for x in ids]
    parts = re.split("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")", text)
    markers = dict(zip(range(1, len(parts), 2), parts[1::2]))
    ids: list[list[int]] = [[added[markers[i]]] if i in markers else [] for i in range(len(parts))]
    for number, more in encoder.encode("" if i in markers else part for i, part in enumerate(parts)):
        ids[number] += more
    return [x for part in ids for x in part]


def cut_points(length: int, limit: int) -> list[int]:
    """Where the pieces of ``length`` tokens start: all but the first are full."""
    first = length % limit
    return ([0] if first else []) + list(range(first, length, limit))


def tokenise(docs: DataFrame, vocabulary: str, limit: int, end_id: int = 0,
             key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut each document into pieces of at most ``limit`` token ids.

    ``vocabulary`` is the path, on the driver, of a byte-pair rank file
    (under 1 MB; it is sent to every executor), which ``added_tokens`` complete.
    A document is its text's ids followed by ``end_id``; a NULL or empty text is
    that one id.  Returns the key, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, on request, the ``ids``.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = added_tokens(vocabulary)
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, added)

        def token_ids(text: str) -> list[int]:
            if _LONG_SPACE.search(text):
                return _long_space_ids(ranks.value, added, text)
            return encoder.encode(text, allowed_special="all")

        for batch in batches:
            at, rows = [], []
            for i, body in enumerate(batch.column(1)):
                ids = np.array([*token_ids(body.as_py() or ""), end_id], dtype="<u4")
                starts = cut_points(len(ids), limit)
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    own = ids[start:stop]
                    at.append(i)
                    rows.append((piece, start, stop - start, zlib.crc32(own.tobytes()), own))
            columns = list(zip(*rows)) if rows else [()] * 5
            out = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()),
                   *[pa.array(c, pa.int64()) for c in columns[1:4]]]
            if with_ids:
                flat = np.concatenate(columns[4]).astype(np.int32) if rows else np.zeros(0, np.int32)
                ends = np.cumsum([0, *columns[2]]).astype(np.int32)
                out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            names = [key, "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(out, names=names[:len(out)])

    return docs.select(key, F.col(text).cast("string")).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset there of each length (1 .. limit)."""
    leaves = 1 << limit.bit_length()
    open_bins = [0] * (2 * leaves)  # segment tree: bins below each node, by room left
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    bins, offsets, n_bins = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def count(room: int, change: int) -> None:
        node = leaves + room
        while node:
            open_bins[node] += change
            node >>= 1

    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        node = leaves + length
        if not open_bins[node]:
            # Up to the first right-hand neighbour with a bin, then down its left edge.
            while node > 1 and (node & 1 or not open_bins[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while node and node < leaves:
                node *= 2
                node += not open_bins[node]
        if node:
            room = node - leaves
            chosen = by_room[room].pop()
            count(room, -1)
        else:
            room, chosen, n_bins = limit, n_bins, n_bins + 1
        bins[i], offsets[i] = chosen, limit - room
        if room > length:
            by_room[room - length].append(chosen)
            count(room - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, limit: int, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``limit``.

    A sequence's pieces fill it from offset 0 without gaps.  Sequence ids are
    unique but not consecutive.  Full pieces are sequences of their own.
    """
    pieces = stored(pieces)
    groups = max(1, -(-pieces.where(F.col("length") < limit).count() // pieces_per_group))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).cast("int"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(group["length"].to_numpy(), limit)
        return group.assign(sequence_id=bins * groups + group["_group"].to_numpy(), offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema)
    packed = dealt.where(F.col("length") < limit).groupBy("_group").applyInPandas(
        place, f"{schema}, sequence_id long, offset long")
    # Negative ids keep the full pieces apart from the packed ones.
    full = dealt.where(F.col("length") >= limit).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(full).drop("_group")


def pack_sequences(docs: DataFrame, vocabulary: str, limit: int, end_id: int = 0, key: str = "doc_id",
                   text: str = "text", pieces_per_group: int = 5_000) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``.

    ``doc_ids`` and ``lengths`` say, in order, where a sequence's ids come from.
    Ids travel once, in groups small enough to assemble in memory.
    """
    groups = max(1, -(-docs.count() // pieces_per_group))
    pieces = tokenise(docs, vocabulary, limit, end_id, key, text, with_ids=True)
    dealt = pieces.select(
        F.pmod(F.xxhash64(key, "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(groups)).alias("group"),
        F.col(key).alias("id"), "length", "ids")

    def assemble(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths, limit)
        order = np.lexsort((offsets, bins))
        starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        pieces_at = pa.array(np.append(starts, len(order)).astype(np.int32))
        ids_at = np.append(0, np.cumsum(lengths[order]))[pieces_at.to_numpy()].astype(np.int32)
        rows = group.take(pa.array(order)).combine_chunks()

        def one(name: str) -> pa.Array:
            column = rows[name]
            return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)

        number = group["group"][0].as_py()
        return pa.table({
            "sequence_id": pa.array(np.arange(len(starts)) * groups + number, pa.int64()),
            "ids": pa.ListArray.from_arrays(pa.array(ids_at), one("ids").flatten()),
            "doc_ids": pa.ListArray.from_arrays(pieces_at, one("id")),
            "lengths": pa.ListArray.from_arrays(pieces_at, one("length")),
        })

    kind = docs.schema[key].dataType.simpleString()
    return dealt.groupBy("group").applyInArrow(
        assemble, f"sequence_id long, ids array<int>, doc_ids array<{kind}>, lengths array<long>")
