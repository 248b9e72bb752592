"""Cluster integer vectors around centroids, exactly, with a filter in rotated coordinates.

Vectors are turned into integers and stored once, together with their leading
coordinates along the principal axes and the norm of what those leave out. A rotation
keeps distances, and two residuals are at least as far apart as their norms. So the
distance of the leading coordinates plus the squared difference of the residual norms
bounds the distance to a centroid from below. Only centroids whose bound doesn't exceed
the best distance found are measured, in integers, so rounding never decides.

Each round adds the vectors of every centroid up within the tasks; what reaches the
driver are the centroids. The numbers of rounds and centroids are fixed, so the result
is the same on every cluster.

Defined results: vectors with another number of components, or with a null, NaN or
infinite one, belong to no cluster and are left out; components beyond ``LARGEST`` count
as ``LARGEST``, so that distances fit 64 bits, and sums of distances that don't fit are
null; equal distances go to the smaller centroid number; repeated rows count as often as
they occur; with fewer vectors than centroids there are fewer centroids, and an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.session import materialize, ship_package

DIMENSIONS = 64
SCALE = 256
CENTROIDS = 40
ROUNDS = 5
LEADING = 16  # coordinates along the principal axes
LARGEST = 2**27  # 64 squared differences of twice this size fit 63 bits
_ROWS = 8192  # vectors worked on at once


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, each component being ``floor(scale * x)``, for the rows with a usable vector."""
    x = F.col(vector_column)
    # NaN is greater than infinity, so one comparison excludes both.
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.greatest(F.lit(float(-LARGEST)), F.least(
        F.lit(float(LARGEST)), v.cast("double") * scale)))
    return rows.where(usable).select(
        F.col(id_column).alias("id"), F.transform(whole, lambda v: F.floor(v).cast("int")).alias("vector"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def principal_axes(vectors: DataFrame, dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all vectors, and the principal axes as columns, strongest first.

    Tasks send one row for each component: its sum and its sums of products.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions + 2))
        for batch in _pieces(batches):
            own = _matrix(batch.column(0), dimensions).astype(np.float64)
            total += np.concatenate([np.full((dimensions, 1), len(own)), own.sum(axis=0)[:, None], own.T @ own], axis=1)
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), *map(pa.array, total.T)],
                                             names=["place", *(f"s{k}" for k in range(dimensions + 2))])

    columns = [f"s{k}" for k in range(dimensions + 2)]
    summed = (vectors.select("vector").mapInArrow(products, "place long, " + ", ".join(f"{c} double" for c in columns))
              .groupBy("place").agg(*(F.sum(c) for c in columns)).orderBy("place").collect())
    if not summed:
        return np.zeros(dimensions), np.eye(dimensions)
    table = np.array([r[1:] for r in summed])
    mean = table[:, 1] / table[0, 0]
    _, axes = np.linalg.eigh(table[:, 2:] / table[0, 0] - np.outer(mean, mean))
    return mean, axes[:, ::-1]


class Rotation:
    """Leading coordinates along given axes, and the norm of the rest."""

    def __init__(self, mean: np.ndarray, axes: np.ndarray, leading: int = LEADING):
        self.mean, self.axes = mean, axes[:, :leading]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """One row for each vector: its leading coordinates, then the residual norm."""
        centred = vectors - self.mean
        leading = centred @ self.axes
        rest = centred - leading @ self.axes.T  # subtracting squares instead would cancel digits
        return np.concatenate([leading, np.linalg.norm(rest, axis=1)[:, None]], axis=1)


def nearest(vectors: np.ndarray, rotated: np.ndarray, centroids: np.ndarray,
            rotated_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid."""
    norms, own = (np.einsum("ij,ij->i", a, a) for a in (rotated, rotated_centroids))
    # As leading coordinates and residual norm stand side by side, this is the sum of both parts of the bound.
    # What rounding may add to it is far below a billionth of the squared norms.
    bounds = norms[:, None] - 2 * (rotated @ rotated_centroids.T) + own - 1e-9 * (norms[:, None] + own + 1)

    def measured(rows: np.ndarray, number: np.ndarray) -> np.ndarray:
        gap = vectors[rows].astype(np.int64) - centroids[number]
        return np.einsum("ij,ij->i", gap, gap)

    every = np.arange(len(vectors))
    best = bounds.argmin(axis=1)
    distance = measured(every, best)
    bounds[every, best] = np.inf
    for number in range(len(centroids)):
        rows = np.flatnonzero(bounds[:, number] <= distance)
        if len(rows):
            found = measured(rows, np.full(len(rows), number))
            better = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
            best[rows[better]], distance[rows[better]] = number, found[better]
    return best, distance


def first_centroids(vectors: DataFrame, count: int = CENTROIDS) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``2:<id>``; equal ids are ordered by vector."""
    chosen = (vectors.withColumn("_order", F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256))
              .orderBy("_order", "vector").limit(count).select("vector").collect())
    return np.array([r[0] for r in chosen], dtype=np.int64)


def _assign(rotation: Rotation, centroids: np.ndarray, totals: bool):
    """Per vector its cluster and distance or, with ``totals``, per cluster the number and the sum of its vectors."""
    rotated_centroids = rotation(centroids.astype(np.float64))
    count, dimensions = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, dimensions + 1), dtype=np.int64)
        for batch in _pieces(batches):
            own = _matrix(batch.column("vector"), dimensions)
            best, distance = nearest(own, _matrix(batch.column("rotated"), rotated_centroids.shape[1]),
                                     centroids, rotated_centroids)
            if totals:
                order = np.argsort(best, kind="stable")
                numbers, starts = np.unique(best[order], return_index=True)
                total[numbers, 0] += np.diff(np.append(starts, len(order)))
                total[numbers, 1:] += np.add.reduceat(own[order].astype(np.int64), starts, axis=0)
            else:
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])
        filled = np.flatnonzero(total[:, 0])
        if totals and len(filled):
            yield pa.RecordBatch.from_arrays([pa.array(filled), *map(pa.array, total[filled].T)],
                                             names=["cluster", *(f"s{k}" for k in range(dimensions + 1))])

    return assign


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of every integer vector, and the final centroids.

    Each round assigns all vectors to the nearest centroid and moves every centroid that has
    vectors to their componentwise mean, rounded down.
    """
    ship_package(vectors.sparkSession)
    vectors = materialize(vectors)
    centroids = first_centroids(vectors, count)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    dimensions = centroids.shape[1]
    rotation = Rotation(*principal_axes(vectors, dimensions))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            rotated = rotation(_matrix(batch.column("vector"), dimensions).astype(np.float64))
            ends = pa.array(np.arange(len(rotated) + 1, dtype=np.int32) * rotated.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(rotated.ravel()))],
                                             names=[*batch.schema.names, "rotated"])

    kind = vectors.schema["id"].dataType.simpleString()
    stored = materialize(vectors.mapInArrow(rotate, f"id {kind}, vector array<int>, rotated array<double>"))
    columns = [f"s{k}" for k in range(dimensions + 1)]
    for _ in range(rounds):
        summed = stored.mapInArrow(_assign(rotation, centroids, True),
                                   "cluster long, " + ", ".join(f"{c} long" for c in columns))
        # Sums of many tasks may need more than 64 bits.
        for row in summed.groupBy("cluster").agg(*(F.sum(F.col(c).cast("decimal(20,0)")) for c in columns)).collect():
            members = int(row[1])
            centroids[row["cluster"]] = [int(v) // members for v in row[2:]]
    return stored.mapInArrow(_assign(rotation, centroids, False), f"id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with the spread of its cluster and of all of them.

    ``centroid_sha256`` is the digest of the final centroid's components, joined by commas.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    placed, centroids = cluster_vectors(integer_vectors(rows, "vec_id", "embedding"))
    placed = materialize(placed)
    spread = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    names = spark.createDataFrame(
        [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    # One row for each centroid.
    clusters = spread.join(names, "cluster").crossJoin(spread.agg(F.try_sum("cluster_inertia").alias("inertia")))
    return placed.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
