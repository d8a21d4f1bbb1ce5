"""The corpus operators run over a folder of tables, each with its usual parameters.

Every job takes ``(spark, data_dir)`` and reads ``documents`` or ``pages`` there.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.llm import (
    bpe,
    clustering,
    divergence,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    sharding,
    suffix_dedup,
    toxicity,
)
from tabrisk.llm.text import fold_of
from tabrisk.sources.tables import read_table

#: The fold that no model learns from.
HELD_OUT_FOLD = 2
SHARDS = 40
SEQUENCE_TOKENS = 2048
#: Sources in code-point order take these weights in turn; the mix is this many times the corpus.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 40 shards by key; show where a 41st would take them."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, learning on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(fold_of() != HELD_OUT_FOLD))
    rows = docs.select("doc_id", (fold_of() == HELD_OUT_FOLD).alias("held_out"), "text")
    return language.identify_language(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group that is equal up to white space."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def score_toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document for toxicity, learning labels on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(fold_of() != HELD_OUT_FOLD)
    model = toxicity.fit_toxicity_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold_of() == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document: 150% of the corpus, sources weighted 5:2:1."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")


def default_vocabulary() -> str:
    """The byte-pair rank file in the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_corpus(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens: where each piece goes."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenise(docs, vocabulary or default_vocabulary(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word runs are at least 75% alike; the smallest id of a group stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text of 100 bytes or more, and what remains."""
    cut = suffix_dedup.cut_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's wording diverges from the other sources of its language, and by which terms."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str, clusters: int = 40, rounds: int = 5) -> DataFrame:
    """The cluster of every embedding, with how closely each cluster and all of them hold together."""
    first = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    rows, centroids = clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters, rounds, first)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    about = (spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
             .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))))
    return rows.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def round_trip_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: how many tokens it takes, and digests of both."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.digest_round_trip(docs, vocabulary or default_vocabulary())
