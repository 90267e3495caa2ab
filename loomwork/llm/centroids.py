"""Centroid clustering of embeddings with Orchard's search.

Every centroid keeps a list of all centroids by their distance from it.  A vector walks the
list of the nearest centroid known so far, jumps to the list of a nearer one as soon as it
meets it, skips those it has been compared with, and stops at the first entry strictly
beyond twice its current distance: by the triangle inequality nothing farther can be nearer,
and nothing there can tie.

Components are scaled to whole numbers, so distances, sums and centroids are exact and don't
depend on how the rows are dealt.  Each round is one pass: tasks send a sum per centroid
and component, never vectors.

Vectors of another length, NULL vectors and vectors with NULL or non-finite components have
no row in the result.  Repeated rows count and return as often as they occur.  With fewer
vectors than centroids every vector starts one.  An empty table gives an empty result.  Extra
columns are ignored.  Components too large for exact distances in 64 bits raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.storage import stored, stored_table
from loomwork.llm.vectors import is_finite, matrix, whole_numbers
from loomwork.sources.tables import read_table

WIDTH = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances between all centroids, and for each centroid all of them from near to far."""
    between = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids], dtype=np.int64).reshape(len(centroids), len(centroids))
    return between, np.argsort(between, axis=1, kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray, between: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller number) and its squared distance, for every vector."""
    best = np.zeros(len(vectors), dtype=np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), dtype=bool)
    visited[:, 0] = True
    place = np.zeros(len(vectors), dtype=np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        met = lists[best[walking], place[walking]]
        within = between[best[walking], met] <= 4 * distance[walking]
        walking, met = walking[within], met[within]
        place[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        found = ((vectors[rows] - centroids[met]) ** 2).sum(axis=1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], place[rows] = met[nearer], found[nearer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def _rescaled(vectors: DataFrame, key: str, vector: str, width: int, scale: int) -> DataFrame:
    """(key, x): the vectors of the right length as whole numbers."""
    usable = vectors.where(is_finite(F.col(vector)) & (F.size(vector) == width))
    # Four times the largest squared distance fits 64 bits.
    limit = isqrt((2**63 - 1) // (16 * width)) - 1

    def rescale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(matrix(batch["x"], width), scale, limit)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), pa.array(x.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch["key"], lists], ["key", "x"])

    rows = usable.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("x"))
    return rows.mapInArrow(rescale, f"key {rows.schema['key'].dataType.simpleString()}, x array<long>")


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each one's mean; those without vectors stay."""
    between, lists = neighbour_lists(centroids)
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        totals = np.zeros((count, width + 1), dtype=np.int64)
        for batch in batches:
            x = matrix(batch["x"], width)
            cluster, _ = nearest(x, centroids, between, lists)
            for c in np.unique(cluster):
                mine = x[cluster == c]
                totals[c, :width] += mine.sum(axis=0)
                totals[c, width] += len(mine)
        used = np.flatnonzero(totals[:, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))), pa.array(totals[used].reshape(-1))],
            ["cluster", "place", "total"])

    parts = rows.select("x").mapInArrow(sums, "cluster long, place long, total long")
    # One row per centroid and component, however many vectors there are.
    found = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    totals = {(r["cluster"], r["place"]): int(r["total"]) for r in found}
    moved = centroids.copy()
    for c in {c for c, _ in totals}:
        moved[c] = [totals[c, place] // totals[c, width] for place in range(width)]
    return moved


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = WIDTH, scale: int = SCALE,
            clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Per vector: ``key``, its cluster, its squared distance from the centroid, the sum of these distances
    over the cluster and over all, and a digest of the centroid.

    The first centroids are the vectors whose keys have the smallest SHA-256 after ``seed``."""
    rows = stored_table(_rescaled(vectors, key, vector, width, scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(draw, "x").limit(clusters).collect()
    centroids = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        moved = _moved(rows, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between, lists = neighbour_lists(centroids)
        for batch in batches:
            found, distance = nearest(matrix(batch["x"], width), centroids, between, lists)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assign, f"key {rows.schema['key'].dataType.simpleString()}, cluster int, distance long"))
    inertia = {r["cluster"]: int(r["total"])
               for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    report = assigned.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # The report has one row per centroid.
    return assigned.join(F.broadcast(report), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster all embeddings."""
    return cluster(read_table(spark, base, "embeddings"))
