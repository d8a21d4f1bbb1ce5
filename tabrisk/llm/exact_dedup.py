"""Exact duplicates by compressed radix tries over whole texts.

Texts are dealt out by length and content digest, so equal texts meet.
Each task inserts full byte strings into a Patricia trie whose end nodes
keep the smallest identifier and the number of copies: two texts are equal
exactly when they end in the same node.  Every task first does the same over its
own input, so that a text with any number of copies is sent on once per
task.  A trie that outgrows its memory moves its heaviest subtree to disk.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.text import SPACE, whole_text

TRIE_BYTES = 64 << 20
_NODE_BYTES = 200


class _Node:
    __slots__ = ("edge", "children", "owner", "copies", "spilled")

    def __init__(self, edge: bytes):
        self.edge, self.children = edge, {}
        self.owner, self.copies, self.spilled = None, 0, None


def _shared(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` has in common with ``b`` from ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[at + low:at + middle] else (low, middle - 1)
    return low


def _smaller(a, b):
    return b if a is None else a if b is None else min(a, b)


class PatriciaTrie:
    """Byte strings with the smallest owner (None counts last) and number of copies of each."""

    def __init__(self, limit: int = TRIE_BYTES):
        self._root, self._limit, self.held = _Node(b""), limit, 0

    def insert(self, text: bytes, owner, copies: int = 1) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.edge) + _NODE_BYTES
            elif not text.startswith(child.edge, at):
                same = _shared(child.edge, text, at)
                upper = node.children[text[at]] = _Node(child.edge[:same])
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                self.held += _NODE_BYTES
                child = upper
            node, at = child, at + len(child.edge)
            if node.spilled:
                pickle.dump((text, owner, copies), node.spilled)
                return
        node.owner = _smaller(node.owner, owner) if node.copies else owner
        node.copies += copies

    @property
    def full(self) -> bool:
        return self.held > self._limit

    def _walk(self, node: _Node, prefix: bytes) -> Iterator[tuple]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.copies:
                yield prefix, node.owner, node.copies
            if node.spilled:
                yield from self._reread(node)
            stack += [(child, prefix + child.edge) for child in node.children.values()]

    def _reread(self, node: _Node) -> Iterator[tuple]:
        below = PatriciaTrie(self._limit)
        with node.spilled as file:
            file.seek(0)
            while True:
                try:
                    below.insert(*pickle.load(file))
                except EOFError:
                    break
                if below.full:
                    below.spill()
        yield from below.entries()

    def entries(self) -> Iterator[tuple]:
        """(text, smallest owner, copies) of every distinct text."""
        return self._walk(self._root, b"")

    def _weight(self, node: _Node) -> int:
        total, stack = 0, [node]
        while stack:
            node = stack.pop()
            total += len(node.edge) + _NODE_BYTES
            stack += node.children.values()
        return total

    def spill(self) -> None:
        """Move the heaviest subtree below the first fork to a temporary file.

        Later strings that reach it are appended there, and it is read back
        as a trie of its own.  The file has no name and goes with its handle.
        """
        node, prefix = self._root, b""
        while len(node.children) == 1:
            node = next(iter(node.children.values()))
            prefix += node.edge
        live = [child for child in node.children.values() if not child.spilled]
        if not live:
            return
        heaviest = max(live, key=self._weight)
        file = tempfile.TemporaryFile()
        freed = self._weight(heaviest)
        for entry in self._walk(heaviest, prefix + heaviest.edge):
            pickle.dump(entry, file)
        heaviest.children, heaviest.owner, heaviest.copies, heaviest.spilled = {}, None, 0, file
        self.held -= freed - len(heaviest.edge) - _NODE_BYTES


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(whole_text(text), SPACE, " ")


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Record batches of about 8 MB of text at most (or one longer text)."""
    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(zip(*held), types)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[0])
        if size > 8 << 20 or len(held) >= 10_000:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per normalised text that several rows have: ``digest``, ``owner``, ``copies``."""

    def inserted(batch: pa.RecordBatch) -> Iterator[tuple]:
        bodies, owners, copies = batch.columns
        return zip((body.as_py() for body in bodies), owners.to_pylist(), copies.to_pylist())

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct text of this task's input once (again after a full trie)."""
        trie, schema = PatriciaTrie(trie_bytes), None
        for batch in batches:
            schema = batch.schema
            for entry in inserted(batch):
                trie.insert(*entry)
                if trie.full:
                    yield from _batches(trie.entries(), schema.names, schema.types)
                    trie = PatriciaTrie(trie_bytes)
        if schema:
            yield from _batches(trie.entries(), schema.names, schema.types)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The final owner of every text dealt to this task that has copies."""
        trie, types = PatriciaTrie(trie_bytes), None
        for batch in batches:
            types = [pa.string(), *batch.schema.types[1:]]
            for entry in inserted(batch):
                trie.insert(*entry)
                if trie.full:
                    trie.spill()
        if types:
            groups = ((hashlib.sha256(body).hexdigest(), owner, copies)
                      for body, owner, copies in trie.entries() if copies > 1)
            yield from _batches(groups, ["digest", "owner", "copies"], types)

    rows = docs.select(normalised(text).cast("binary").alias("body"), F.col(key).alias("owner"),
                       F.lit(1).cast("long").alias("copies"))
    owner = f"owner {docs.schema[key].dataType.simpleString()}, copies long"
    return (
        rows.mapInArrow(combine, f"body binary, {owner}")
        .repartition(F.octet_length("body"), F.xxhash64("body"))
        .mapInArrow(settle, f"digest string, {owner}")
    )


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For every row: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their normalised forms are; a NULL text is an empty
    one.  Of a group the smallest identifier stays, NULL only when there is
    no other.  Rows that repeat an identifier count one by one in
    ``group_size`` and are all marked as kept with it.
    """
    groups = duplicate_groups(docs, key, text, trie_bytes)
    rows = docs.select(F.col(key), F.sha2(normalised(text).cast("binary"), 256).alias("text_sha256"))
    alone = F.col("copies").isNull()
    keep = F.when(alone, F.col(key)).otherwise(F.col("owner"))
    return rows.join(groups, F.col("text_sha256") == F.col("digest"), "left").select(
        key, keep.alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("copies")).cast("long").alias("group_size"),
        F.col(key).eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct normalised text, columns unchanged.

    Of rows that repeat both text and identifier one stays.
    """
    groups = duplicate_groups(docs, key, text)
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"),
                       F.sha2(normalised(text).cast("binary"), 256).alias("_digest"))
    joined = rows.join(groups, F.col("_digest") == F.col("digest"), "left")
    alone = joined.where("copies is null").select("row.*")
    owners = joined.where(F.col("copies").isNotNull() & F.col(f"row.{key}").eqNullSafe(F.col("owner")))
    return alone.unionByName(owners.dropDuplicates(["digest"]).select("row.*"))
