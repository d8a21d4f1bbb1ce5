"""From raw documents to packed training sequences.

Each stage works on everything its predecessor kept.  Its result is written
as Parquet and read again, so a lost executor never sends the job back more
than one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm import exact_dedup, jobs, language, mixing, near_dedup, packing
from tabrisk.session import shared_dir
from tabrisk.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letters, or no clear winner."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is at least 75% alike."""
    return near_dedup.drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its target."""
    return mixing.take_copies(docs, mixing.mix_sources(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of full length, with the documents that each holds."""
    return packing.pack_sequences(docs, jobs.default_vocabulary(), jobs.SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_by_source),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; returns the packed sequences.

    Results go to a new folder in the cluster's shared folder, one subfolder per stage.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
