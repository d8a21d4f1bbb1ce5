"""How far the sources of a language diverge from one another, and which terms set each apart.

Term shares of every (language, source) group are compared with those of all
other sources of the language.  The work is cut into cells of a cube: a cell
owns one block of groups, another block to compare it with, and one block of
terms.  It receives the slices of the two group blocks within its terms, adds up
its part of every divergence between them, and the parts are then summed along
the term axis.  A cell's size is fixed, however many terms, groups or rows there are.

All arithmetic is exact.  A share is a whole number of billionths, plus one:
``1 + 10^9 (count + 1) div (N + V)`` for a group with ``N`` occurrences of the ``V``
terms that its language keeps.  The divergence of shares ``p`` from ``q`` sums
``(p - q)^2 div q`` over the terms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.text import whole_text
from tabrisk.session import stored

#: Letters in UTF-8: A-Z, a-z and every byte of a character beyond ASCII.
_TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Entries that a task gathers before it hands its counts on.
_HELD_TERMS = 500_000

GROUPS_PER_BLOCK = 64
TERMS_PER_BLOCK = 20_000


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` that hold it.

    A term is a run of letters, A-Z in lower case; everything beyond ASCII counts
    as a letter.  NULL languages, sources and texts are read as empty.  Every
    group has a row with a NULL term and its number of documents, so groups without
    terms are there too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, tuple[Counter, Counter]] = {}

        def counted() -> pa.RecordBatch:
            rows = [(*group, term, n, inside[term]) for group, (every, inside) in seen.items()
                    for term, n in every.items()]
            seen.clear()
            columns = list(zip(*rows)) or [()] * 5
            terms = pa.array(columns[2], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), terms,
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for *group, body in zip(*[column.to_pylist() for column in batch.columns]):
                every, inside = seen.setdefault(tuple(group), (Counter(), Counter()))
                words = Counter(_TERM.findall(body.lower()))
                every.update(words)
                inside.update(words.keys())
                every[None] += 1
                inside[None] += 1
            if sum(len(every) for every, _ in seen.values()) > _HELD_TERMS:
                yield counted()
        yield counted()

    rows = docs.select(whole_text(f"`{lang}`").alias("lang"), whole_text(f"`{source}`").alias("source"),
                       whole_text(f"`{text}`").cast("binary").alias("body"))
    counts = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # Tasks have summed up already; dealt by language and term, the rows of a term also lie together.
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column) -> Column:
    """A term's share in billionths, plus one; decimals hold the product of any two counts."""
    return F.lit(1).cast("long") + F.call_function(
        "div", F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def _excess(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def group_shares(counts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The groups and the shares of their terms, both stored.

    Groups: ``lang``, ``source``, ``number`` (0, 1, ... within the language), ``terms``
    (that the language keeps), ``rest`` (the share of a term that the group lacks).
    Shares: ``lang``, ``source``, ``number``, ``term``, ``p`` and the language's own ``q``.
    """
    everywhere = Window.partitionBy("lang", "term")
    rows = stored(
        counts.withColumns({"lang_n": F.sum("n").over(everywhere), "lang_docs": F.sum("docs").over(everywhere),
                            "once": F.col("source") == F.min("source").over(everywhere)})
        .where((F.col("lang_docs") >= least_docs) | F.col("term").isNull()).drop("docs", "lang_docs"))
    kept = rows.where("term is not null")
    sizes = kept.where("once").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (
        rows.where("term is null").select("lang", "source")
        .join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("terms", zero).alias("terms"), F.coalesce("total", zero).alias("total"),
                F.coalesce("lang_total", zero).alias("lang_total"),
                (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"))
    )
    # Without terms a language has no shares to compare; 1 stands in for its empty total.
    everything = F.greatest(F.col("total") + F.col("terms"), F.lit(1))
    groups = stored(groups.withColumn("rest", _share(zero, everything)))
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", _share(F.col("n"), F.col("total") + F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total") + F.col("terms")).alias("q"))
    return groups, stored(shares)


def _cell(cell: pa.Table, block: int) -> pa.Table:
    """One cell's part of the divergence between its two blocks of ``block`` groups, both ways.

    Rows without a term are the groups, with the share of a term they lack.
    """
    term, number, p = (cell[name].combine_chunks() for name in ("term", "number", "p"))
    first, second = cell["first"][0].as_py(), cell["second"][0].as_py()
    is_group = term.is_null().to_numpy(zero_copy_only=False)
    numbers, shares = number.to_numpy(), p.to_numpy()
    members = np.sort(numbers[is_group])
    coded = term.filter(pa.array(~is_group)).dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    rest = shares[is_group][np.argsort(numbers[is_group])]
    table = np.repeat(rest[:, None], len(coded.dictionary), axis=1)
    table[np.searchsorted(members, numbers[~is_group]), coded.indices.to_numpy(zero_copy_only=False)] = shares[~is_group]

    blocks = members // block
    found = []
    for one, other in {(first, second), (second, first)}:
        rows = table[blocks == one]
        for q_number, q in zip(members[blocks == other], table[blocks == other]):
            apart = rows - q
            parts = (apart * apart // q).sum(axis=1)
            found += zip(members[blocks == one].tolist(), [int(q_number)] * len(rows), parts.tolist())
    columns = list(zip(*[pair for pair in found if pair[0] != pair[1]])) or [()] * 3
    return pa.table({
        "lang": pa.array([cell["lang"][0].as_py()] * len(columns[0]), pa.string()),
        "number": pa.array(columns[0], pa.int32()), "other": pa.array(columns[1], pa.int32()),
        "part": pa.array(columns[2], pa.int64()), "present": pa.array([len(coded.dictionary)] * len(columns[0]), pa.int64())})


def source_pairs(groups: DataFrame, shares: DataFrame, groups_per_block: int = GROUPS_PER_BLOCK,
                 terms_per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, how far it diverges from it."""
    layers = F.greatest(F.lit(1), F.ceil(F.col("terms") / terms_per_block)).cast("int")
    blocks = F.ceil(F.col("groups") / groups_per_block).cast("int")
    plan = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count("*").alias("groups")).select(
        "lang", layers.alias("layers"), blocks.alias("blocks"))
    outlines = groups.join(plan, "lang").select(
        "lang", "number", F.lit(None).cast("string").alias("term"), F.col("rest").alias("p"), "blocks",
        F.explode(F.sequence(F.lit(0), F.col("layers") - 1)).alias("layer"))
    entries = shares.join(plan, "lang").select(
        "lang", "number", "term", "p", "blocks", F.pmod(F.xxhash64("term"), F.col("layers")).cast("int").alias("layer"))
    own = F.floor(F.col("number") / groups_per_block).cast("int")
    slices = outlines.unionByName(entries).select(
        "lang", "layer", "number", "term", "p", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing"))
    cells = slices.select("lang", "layer", F.least("own", "facing").alias("first"),
                          F.greatest("own", "facing").alias("second"), "number", "term", "p")
    cube = ["lang", "layer", "first", "second"]
    # Dealt anew, or all cells of a language would stay in the task that its join left them in.
    parts = cells.repartition(*cube).groupBy(*cube).applyInArrow(
        lambda cell: _cell(cell, groups_per_block), "lang string, number int, other int, part long, present long")
    summed = parts.groupBy("lang", "number", "other").agg(F.sum("part").alias("part"), F.sum("present").alias("present"))
    names = groups.select("lang", "number", "source", "terms", F.col("rest").alias("p"))
    others = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"), F.col("rest").alias("q"))
    # Terms that neither block holds were in no cell; they all add the same.
    value = F.col("part") + (F.col("terms") - F.col("present")) * _excess("p", "q")
    return summed.join(names, ["lang", "number"]).join(others, ["lang", "other"]).select(
        "lang", "source", "item", value.alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200, text: str = "text",
                      lang: str = "lang", source: str = "source", groups_per_block: int = GROUPS_PER_BLOCK,
                      terms_per_block: int = TERMS_PER_BLOCK) -> DataFrame:
    """Rank, for every (``lang``, ``source``) group, the other sources and its own terms.

    Part ``pair`` has the divergence of the group from each other source of its
    language, part ``term`` the ``most_terms`` terms that it uses more than the
    language as a whole, by their share of that divergence.  A language keeps the
    terms that at least ``least_docs`` of its documents hold.  Ranks start at 1,
    largest value first, ties by item.

    NULL text, language and source count as empty; repeated rows count as
    documents of their own; other columns play no part.  A language with one source
    has no pairs, one without kept terms has pairs of value 0, and an empty table
    gives no rows.  The block sizes set how much one cell holds, never the result.
    """
    groups, shares = group_shares(term_counts(docs, text, lang, source), least_docs)
    pairs = source_pairs(groups, shares, groups_per_block, terms_per_block).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    terms = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _excess("p", "q").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(ranked)
