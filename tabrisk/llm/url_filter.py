"""Filter URLs by a list of host and path rules of any length.

The rules' 64-bit digests are one sorted array in a file that every
executor memory-maps.  A URL's possible rules (each parent domain with each
path prefix length in use) are hashed and looked up by binary search, a batch
at a time, and a hit counts only if the stored rule text is the same, so
digests that collide do no harm.  Memory stays flat however long the list.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENTRY = np.dtype([("digest", "<u8"), ("start", "<u8"), ("size", "<u4"), ("block", "?")])


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and where ``://`` is missing."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def write_index(rules: Sequence[Rule], folder: str) -> list[str]:
    """Write the sorted digest array and the rule texts; returns both paths.

    Of rules with the same host and path the last one counts.
    """
    texts = {rule.host.encode() + b"\0" + rule.path.encode(): rule.verdict == "block" for rule in rules}
    entries, at = np.zeros(len(texts), _ENTRY), 0
    name = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}")
    with open(f"{name}.txt", "wb") as file:
        for i, (text, block) in enumerate(texts.items()):
            entries[i] = (xxhash.xxh64_intdigest(text), at, len(text), block)
            at += file.write(text)
    np.save(f"{name}.npy", np.sort(entries, order="digest"))
    return [f"{name}.npy", f"{name}.txt"]


class RuleIndex:
    """Looks rules up in the memory-mapped files of ``write_index``."""

    def __init__(self, entries: str, texts: str):
        self._entries = np.load(entries, mmap_mode="r")
        self._digests = self._entries["digest"]
        self._texts = np.memmap(texts, np.uint8, "r") if os.path.getsize(texts) else np.zeros(0, np.uint8)

    def find(self, wanted: list[bytes]) -> list[bool | None]:
        """Per text: whether its rule blocks, or None if there is no such rule."""
        digests = np.array([xxhash.xxh64_intdigest(text) for text in wanted], "<u8")
        at, found = np.searchsorted(self._digests, digests), [None] * len(wanted)
        inside = np.flatnonzero(at < len(self._digests))
        for i in inside[self._digests[at[inside]] == digests[inside]]:
            entry = at[i]
            while found[i] is None and entry < len(self._digests) and self._digests[entry] == digests[i]:
                _, start, size, block = self._entries[entry]
                if self._texts[int(start):int(start) + int(size)].tobytes() == wanted[i]:
                    found[i] = bool(block)
                entry += 1
        return found


def _parents(host: str) -> list[str]:
    """The host and every domain above it, longest first."""
    labels = host.split(".")
    return [".".join(labels[i:]) for i in range(len(labels))]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow",
               key: str = "page_id", url: str = "url") -> DataFrame:
    """For every row: ``host``, ``path``, the ``rule`` that applies and its ``verdict``.

    The longest rule (host and path together, then host) wins; a URL
    without a rule gets ``default`` and a NULL rule.  Rule hosts are written
    in lower case.
    """
    context = pages.sparkSession.sparkContext
    # In the application's own files folder, which Spark serves to executors and removes at the end.
    index_files = write_index(rules, tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()))
    for path in index_files:
        context.addFile(path)
    files = [os.path.basename(path) for path in index_files]
    lengths = sorted({len(rule.path) for rule in rules}, reverse=True)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(*map(SparkFiles.get, files))
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            tried = [(i, parent, path[:n]) for i, (host, path) in enumerate(zip(hosts, paths)) if host
                     for parent in _parents(host) for n in lengths if n <= len(path)]
            best: list[tuple | None] = [None] * len(hosts)
            blocks = index.find([parent.encode() + b"\0" + path.encode() for _, parent, path in tried])
            for (i, parent, path), block in zip(tried, blocks):
                if block is not None:
                    hit = (len(parent) + len(path), len(parent), parent + path, block)
                    best[i] = max(best[i], hit) if best[i] else hit
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array([hit and hit[2] for hit in best], pa.string()),
                pa.array([default if hit is None else "block" if hit[3] else "allow" for hit in best], pa.string()),
            ], names=[*batch.schema.names, "rule", "verdict"])

    host, path = url_parts(url)
    parts = pages.select(key, host.alias("host"), path.alias("path"))
    return parts.mapInArrow(
        judge, f"`{key}` {pages.schema[key].dataType.simpleString()}, host string, path string, rule string, verdict string")
