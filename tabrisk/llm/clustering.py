"""Cluster vectors around centroids, with distance bounds that outlast a round.

Every vector keeps a lower bound on its distance to all centroids but its own.
While its own centroid is nearer than that, no other has to be looked at.  When
centroids move, the bounds are loosened by as much as any vector of the cluster
can have come nearer to one of them.  That is less than the whole drift: seen in
the plane through the centre of the cluster and the drifting centroid's path, a
drift across the line of sight brings hardly anything nearer.  Vectors that the
bounds leave in doubt are compared with every centroid.

Components are whole numbers and so are all distances and means, which makes the
result independent of how rows are partitioned and summed.  Only the centroids,
one radius and one count for each reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.session import shared_dir

#: Components up to this size give squared distances that fit 64 bits.
LARGEST = 1 << 27
#: Up to this size, all terms of a squared distance are exact as floating-point numbers too.
_EXACT_AS_FLOAT = 1 << 21
#: Bounds are floating-point numbers; a margin of this share keeps rounding from deciding anything.
_MARGIN = 1e-9


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, key: str = "vec_id",
                  vector: str = "embedding") -> DataFrame:
    """``id`` and ``x``, the components times ``scale`` rounded down, of the vectors that can be placed.

    Left out are vectors that are NULL, have another number of components, or
    hold one that is NULL, not finite or, once scaled, beyond 2^27.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(f"`{vector}`"), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST), F.lit(False)))
    usable = vectors.where((F.size(F.col(f"`{vector}`")) == dimensions) & fits)
    return usable.select(F.col(f"`{key}`").alias("id"), scaled.cast("array<int>").alias("x"))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(abs(vectors).max(initial=0), abs(centroids).max(initial=0))
    kind = np.float64 if largest <= _EXACT_AS_FLOAT else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def approach(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer to one of its vectors another centroid can have come.

    A cluster lies within ``radii[i]`` of ``old[i]``.  A centroid that moves by d comes
    nearer to a point by at most d cos(t), where t is the angle, at the middle of its
    way, between the way and the point.  The ball around ``old[i]`` spans a cone there,
    and the least angle within the cone counts.
    """
    ways = (new - old).astype(float)
    lengths = np.sqrt((ways * ways).sum(axis=1))
    sight = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((sight * sight).sum(axis=2))
    along = (sight * ways[None]).sum(axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        centre = np.arccos(np.clip(along / (far * lengths), -1, 1))
        width = np.arcsin(np.clip(radii[:, None] / far, 0, 1))
        nearest = np.where(radii[:, None] < far, np.maximum(centre - width, 0), 0)
    nearer = lengths * np.clip(np.cos(np.nan_to_num(nearest)), 0, 1) * (1 + _MARGIN)
    np.fill_diagonal(nearer, 0)
    return nearer.max(axis=1)


def assign(table: pa.RecordBatch, centroids: np.ndarray, loosened: np.ndarray) -> pa.RecordBatch:
    """Give every vector its nearest centroid (the smaller number of equally near ones), distance and bound."""
    vectors = table["x"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(table), centroids.shape[1])
    cluster = table["cluster"].to_numpy(zero_copy_only=False).copy()
    bound = table["bound"].to_numpy(zero_copy_only=False) - loosened[cluster]
    apart = vectors - centroids[cluster]
    distance = (apart * apart).sum(axis=1)
    doubtful = np.flatnonzero(np.sqrt(distance) * (1 + _MARGIN) >= bound)
    if len(doubtful):
        every = squared_distances(vectors[doubtful], centroids)
        best = every.argmin(axis=1)
        at = np.arange(len(doubtful)), best
        cluster[doubtful], distance[doubtful] = best, every[at]
        every[at] = np.iinfo(np.int64).max
        bound[doubtful] = np.sqrt(every.min(axis=1)) * (1 - _MARGIN)
    return pa.RecordBatch.from_arrays(
        [table["id"], table["x"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64()), pa.array(bound, pa.float64())],
        names=["id", "x", "cluster", "distance", "bound"])


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, first: Column, dimensions: int = 64,
                    scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors``; returns the assigned rows and the final centroids.

    The first centroids are the ``clusters`` vectors that come first by ``first``, an
    expression over ``id``.  Each round assigns every vector to its nearest centroid and
    then moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays.  After the last round vectors are assigned once more.

    The rows have ``id``, ``x`` (whole components), ``cluster`` and ``distance`` (squared).
    Vectors that ``whole_vectors`` leaves out have no row.  Repeated rows count each time
    and share their cluster.  With fewer vectors than ``clusters`` each starts one of its
    own; with none the result is empty.  Each round's table goes to the shared folder, so a
    lost executor never costs more than one round.
    """
    spark = vectors.sparkSession
    folder = f"{shared_dir(spark)}/clusters-{uuid.uuid4().hex}"
    whole_vectors(vectors, dimensions, scale, key, vector).withColumns(
        {"cluster": F.lit(0), "distance": F.lit(0).cast("long"), "bound": F.lit(-1.0)}).write.parquet(f"{folder}/start")
    table = spark.read.parquet(f"{folder}/start")
    chosen = table.orderBy(first, "x").limit(clusters).select("x").collect()
    centroids = np.array([row["x"] for row in chosen], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return table.drop("bound"), centroids

    def assigned(rows: DataFrame, centroids: np.ndarray, loosened: np.ndarray, name: str) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield assign(batch, centroids, loosened)

        rows.mapInArrow(work, rows.schema).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    loosened = np.zeros(len(centroids))
    for number in range(rounds):
        table = assigned(table, centroids, loosened, str(number))
        sums = table.groupBy("cluster").agg(
            F.count("*").alias("n"), F.max("distance").alias("farthest"),
            F.array(*[F.sum(F.col("x")[i]) for i in range(dimensions)]).alias("sums")).collect()
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for row in sums:
            moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
            radii[row["cluster"]] = np.sqrt(row["farthest"]) * (1 + _MARGIN)
        loosened = approach(centroids, moved, radii)
        centroids = moved
    return assigned(table, centroids, loosened, "last").drop("bound"), centroids
