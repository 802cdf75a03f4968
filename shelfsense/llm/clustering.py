"""Exact k-means of integer vectors that compares few vectors with few centroids.

A few pivots span a simplex. From its distances to the pivots, each vector gets a place in the
space of the simplex and a height above it. The same is done for centroids. The distance of two
such apexes, once with the heights on the same side and once on opposite sides, encloses the
distance of the vectors. So most centroids are ruled out by a handful of numbers, and only
the rest are compared component by component, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsense.session import stored

PIVOTS = 32


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` and ``b``, in the calling thread alone: tasks share their machine."""
    return np.einsum("ik,jk->ij", a, b)


class Simplex:
    """Apex coordinates of vectors, from their squared distances to the pivots."""

    def __init__(self, pivots: np.ndarray) -> None:
        # The first pivot is the origin; those in the span of earlier ones add nothing.
        self.origin, axes, kept = pivots[0], [], []
        for p in pivots[1:]:
            rest = (p - self.origin).astype(float)
            for axis in axes:
                rest -= axis * (axis @ rest)
            if (size := np.linalg.norm(rest)) > 1e-3 * np.linalg.norm(p - self.origin):
                axes.append(rest / size)
                kept.append(p)
        self.pivots = np.array([self.origin, *kept])
        edges = (self.pivots[1:] - self.origin).astype(float)
        base = edges @ np.array(axes).reshape(-1, len(self.origin)).T  # lower triangular
        self.solve = np.linalg.inv(base) / 2
        self.squares = (edges**2).sum(1)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], axis=1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates in the span of the pivots, then the height above it."""
        away = distances[:, 0].astype(float)
        flat = products(away[:, None] + self.squares - distances[:, 1:], self.solve)
        return np.column_stack([flat, np.sqrt(np.maximum(away - (flat**2).sum(1), 0))])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid (the first of equals), and how many pairs were compared."""
    flat = (apexes**2).sum(1)[:, None] + (tops**2).sum(1) - 2 * products(apexes[:, :-1], tops[:, :-1])
    heights = 2 * apexes[:, -1:] * tops[:, -1]
    slack = 1e-6 * (1 + (apexes**2).sum(1)[:, None] + (tops**2).sum(1))  # far above the rounding of the bounds
    near = flat - heights - slack <= (flat + heights + slack).min(1)[:, None]
    row, number = np.nonzero(near)
    gap = vectors[row] - centroids[number]
    distance = np.einsum("ij,ij->i", gap, gap)
    starts = np.searchsorted(row, np.arange(len(vectors)))
    best = np.minimum.reduceat(distance, starts)
    first = np.minimum.reduceat(np.where(distance == best[row], number, len(centroids)), starts)
    return first, best, len(row)


def whole_vectors(table: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``vector`` (256 times each component, rounded down) of all complete finite embeddings."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return table.filter((F.size("embedding") == dimensions) & ~odd).select("vec_id", whole.alias("vector"))


def seeds(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(place.asc_nulls_last(), "vector").limit(k).collect()], np.int64)


def with_distances(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = simplex.distances(matrix(batch.column(1)))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(away.ravel()), away.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.int64()))], ["vec_id", "vector", "pivots"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"vec_id {id_type}, vector array<long>, pivots array<long>")


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def assigned(batch: pa.RecordBatch, simplex: Simplex, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of ``batch``, the nearest centroid of each, and its squared distance."""
    vectors = matrix(batch.column("vector"))
    tops = simplex.apexes(simplex.distances(centroids))
    return vectors, *nearest(vectors, simplex.apexes(matrix(batch.column("pivots"))), centroids, tops)[:2]


def moved(measured: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """``centroids`` after one round: the mean of the vectors nearest to each, rounded down."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, number, _ = assigned(batch, simplex, centroids)
                np.add.at(sums, number, vectors)
                sizes += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": used, "size": sizes[used], "sums": list(sums[used])}, pa.schema(
            [("cluster", pa.int64()), ("size", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = measured.mapInArrow(add_up, "cluster long, size long, sums array<long>")
    sums = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])])
    centroids = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), sums.alias("sums")).collect():
        centroids[row.cluster] = np.array(row.sums) // row.size
    return centroids


def cluster(table: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2, pivots: int = PIVOTS) -> DataFrame:
    """Nearest of ``k`` centroids for every vector of ``table`` (``vec_id``, ``embedding``), after ``rounds`` of k-means.

    Embeddings of another length, or with null, NaN or infinite components, are left out. All
    arithmetic is exact for components up to a million. Equal distances go to the smaller centroid number. With
    fewer than ``k`` vectors each of them is a centroid at first; centroids without vectors stay.
    Repeated rows count as often as they occur, and each gives a row; null ids are seeds last.
    Other columns are ignored, and an empty table gives no rows.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, dimensions)
    centroids = seeds(vectors, k, seed)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    columns = f"vec_id {id_type}, cluster int, distance long"
    totals = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], f"{columns}, {totals.split(', ', 1)[1]}")
    simplex = Simplex(centroids[:pivots])
    measured = stored(with_distances(vectors, simplex), "vectors")
    for _ in range(rounds):
        centroids = moved(measured, simplex, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, number, distance = assigned(batch, simplex, centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stored(measured.mapInArrow(place, columns), "clusters")
    sums = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(i, total, sum(sums.values()), digests[i]) for i, total in sums.items()]
    return placed.join(spark.createDataFrame(rows, totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, with its distance and the cluster's centroid."""
    return cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
