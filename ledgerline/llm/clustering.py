"""Exact k-means on embeddings, with most distances ruled out by a few rotated coordinates.

Vectors are taken in whole steps of 1/256 and turned so that their first coordinates hold
most of the variance. Stored with each vector are its leading coordinates and the length
of the rest. The distance in these few numbers is never more than the real one, as two
rests are at least as far apart as their lengths differ. So a centroid is passed over when already
this lower bound exceeds the distance to another; all others are compared in integers.

Results: one row per vector, repeated rows included, with the number of its cluster and its squared
distance from the centroid. Ties go to the smaller number. Rows whose vector is missing, has a
missing or infinite entry or another length than ``dimensions`` are left out. With fewer
vectors than clusters there are as many clusters as vectors; an empty table gives no rows.
Entries may reach a million in size, so that distances fit 64 bits; larger ones are an error. Columns
beside the key and the vector are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.components import saved
from ledgerline.llm.eigen import leading_eigenpairs
from ledgerline.llm.vectors import STEPS_PER_UNIT, add_up, covariance, integer_vectors, matrix

LEADING = 16
ROWS_AT_ONCE = 1024
LARGEST_ENTRY = STEPS_PER_UNIT * 1_000_000


def rotated(x: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The coordinates of ``x`` along ``axes`` (orthonormal columns) and the length of the rest."""
    moved = x - centre
    along = moved @ axes
    rest = (moved * moved).sum(axis=1) - (along * along).sum(axis=1)
    return np.column_stack([along, np.sqrt(np.maximum(rest, 0))])


def nearest(x: np.ndarray, turned: np.ndarray, centroids: np.ndarray, turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid."""
    sizes, others = (turned * turned).sum(axis=1)[:, None], (turned_centroids * turned_centroids).sum(axis=1)
    bounds = sizes + others - 2 * turned @ turned_centroids.T
    bounds -= 1e-9 * (sizes + others) + 1e-6  # more than rounding may have added
    exact = lambda rows, numbers: ((x[rows] - centroids[numbers]) ** 2).sum(axis=1)
    every = np.arange(len(x))
    reached = exact(every, bounds.argmin(axis=1))
    rows, numbers = np.nonzero(bounds <= reached[:, None])
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, numbers] = exact(rows, numbers)
    chosen = distances.argmin(axis=1)
    return chosen, distances[every, chosen]


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:id`` has the smallest SHA-256 digests, in their order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([row.x for row in rows.orderBy(digest, "x").limit(clusters).collect()], np.int64)


def assign(stored: DataFrame, centroids: np.ndarray, turned_centroids: np.ndarray, columns: str) -> DataFrame:
    """Each vector's ``id``, ``cluster`` and ``distance``; or, where ``columns`` has ``sums``, for every
    cluster and task the number of vectors and their sum."""
    size, summed = centroids.shape[1], "sums" in columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            for part in slices(batch):
                x, turned = matrix(part.column(1), size), matrix(part.column(2), turned_centroids.shape[1])
                found = [nearest(x[i : i + ROWS_AT_ONCE], turned[i : i + ROWS_AT_ONCE], centroids, turned_centroids) for i in range(0, len(x), ROWS_AT_ONCE)]
                clusters, distances = (np.concatenate(values) for values in zip(*found))
                if summed:
                    np.add.at(totals, clusters, np.column_stack([np.ones(len(x), np.int64), x]))
                else:
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(clusters, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])
        if summed:
            there = np.flatnonzero(totals[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(list(totals[there]), pa.list_(pa.int64()))], ["cluster", "sums"])

    return stored.select("id", "x", "turned").mapInArrow(run, columns)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``cluster`` and ``distance`` of every vector, and the final centroids.

    Each of the ``rounds`` moves every centroid that has vectors to their mean, rounded down.
    """
    rows = saved(integer_vectors(vectors, key, vector).where(F.size("x") == dimensions))
    kind = vectors.schema[key].dataType.simpleString()
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return rows.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    if rows.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0] > LARGEST_ENTRY:
        raise ValueError(f"vectors have entries beyond {LARGEST_ENTRY // STEPS_PER_UNIT}")
    totals = add_up(rows, lambda x: np.append(len(x), x.sum(axis=0))[None], dimensions, "bigint")[0]
    centre = totals[1:] / totals[0]
    _, axes = leading_eigenpairs(covariance(rows, dimensions, centre, int(totals[0])), LEADING)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                turned = rotated(matrix(part.column(1), dimensions), centre, axes)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(list(turned), pa.list_(pa.float64()))], ["id", "x", "turned"])

    stored = saved(rows.mapInArrow(turn, f"id {kind}, x array<bigint>, turned array<double>"))
    sums = F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(dimensions + 1)))
    for _ in range(rounds):
        parts = assign(stored, centroids, rotated(centroids, centre, axes), "cluster int, sums array<bigint>")
        centroids = centroids.copy()
        for row in parts.groupBy("cluster").agg(sums.alias("sums")).collect():  # one row per cluster
            centroids[row.cluster] = np.array(row.sums[1:]) // row.sums[0]
    found = assign(stored, centroids, rotated(centroids, centre, axes), f"id {kind}, cluster int, distance bigint")
    return saved(found).withColumnRenamed("id", key), centroids
