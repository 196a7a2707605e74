"""Whitening embeddings: their leading components, each with variance 1.

Spark adds up the centred covariance of all distinct vectors; its eigenvectors are found on
the driver, from a table as wide and high as the vectors are long; they are broadcast, and
every vector is projected on them. Vectors are taken in whole steps of 1/256, so that sums are exact.

Results: one row per vector and component, repeated rows included. Rows whose vector is
missing, or has a missing or infinite entry, are left out, as are those that differ in length
from most others. Copies of a vector count once in the covariance. A component
without variance (fewer different vectors than components) has NULL for ``whitened``. An empty
table gives no rows. Columns beside the key and the vector are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices
from ledgerline.llm.components import saved
from ledgerline.llm.eigen import leading_eigenpairs
from ledgerline.llm.vectors import add_up, covariance, integer_vectors, matrix

NO_VARIANCE = 1e-12  # as a share of all variance


@dataclass(frozen=True)
class Whitening:
    """The projection, and the figures of the vectors that it was fitted to."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    @property
    def scaled(self) -> np.ndarray:
        """The components that have variance, each over its standard deviation."""
        return self.components / np.sqrt(self.values)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.count) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Sum over dimensions of (count * x - sums)^2, exactly."""
        sums = [int(value) for value in self.sums]
        safe = float(np.abs(x).max(initial=0)) * max(map(abs, sums), default=0) * len(sums) < 2**62
        exact, sums_there = (x, self.sums) if safe else (x.astype(object), np.array(sums, object))
        with_sums, squares, rest = exact @ sums_there, (exact * exact).sum(axis=1), sum(value * value for value in sums)
        n = self.count
        return [Decimal(n * n * int(square) - 2 * n * int(crossed) + rest) for square, crossed in zip(squares, with_sums)]


def common_length(rows: DataFrame) -> int:
    """The length that most vectors have."""
    lengths = rows.groupBy(F.size("x").alias("size")).count()
    return lengths.orderBy(F.desc("count"), F.desc("size")).first()["size"]


def fit_whitening(fit: DataFrame, size: int, components: int) -> Whitening:
    """The leading components of the vectors ``x`` of ``fit``, all of length ``size``."""
    totals = add_up(fit, lambda x: np.append(len(x), x.sum(axis=0))[None], size, "bigint")[0]
    count, sums = int(totals[0]), totals[1:]
    spread = covariance(fit, size, sums / count, count)
    values, vectors = leading_eigenpairs(spread, components)
    total = spread.trace()
    there = values > NO_VARIANCE * total
    return Whitening(count, sums, values[there], vectors[:, there], values[there] / total if total > 0 else values[there])


def identity_error(fit: DataFrame, size: int, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    if not len(whitening.values):
        return 0.0
    mean = add_up(fit, lambda x: whitening.apply(x).sum(axis=0)[None], size)[0] / whitening.count
    return float(np.abs(covariance(fit, size, mean, whitening.count, whitening.apply) - np.eye(len(whitening.values))).max())


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation``, ``whitened``,
    ``explained`` (share of all variance) and ``identity_error``, the same for all rows."""
    rows = saved(integer_vectors(vectors, key, vector))
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"id {kind}, deviation decimal(38,0), whitened array<double>"
    if rows.isEmpty():
        shown = rows.select("id", F.lit(0).alias("component"), *(F.lit(None).cast(t).alias(c) for c, t in (("n", "long"), ("deviation", "decimal(38,0)"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double"))))
        return shown.withColumnRenamed("id", key)
    size = common_length(rows)
    rows = rows.where(F.size("x") == size)
    fit = saved(rows.select("x").distinct())
    whitening = fit_whitening(fit, size, components)
    error = identity_error(fit, size, whitening)
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                x = matrix(part.column(1), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.deviations(x), pa.decimal128(38, 0)), pa.array(list(model.apply(x)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"]
                )

    shown = min(components, size)
    explained = F.array(*(F.lit(float(share)) for share in whitening.explained), *[F.lit(0.0)] * (shown - len(whitening.explained)))
    return rows.mapInArrow(run, schema).select(
        F.col("id").alias(key), F.explode(F.sequence(F.lit(1), F.lit(shown))).alias("component"), F.lit(whitening.count).cast("long").alias("n"), "deviation", "whitened"
    ).select(
        key, "component", "n", "deviation", F.get("whitened", F.col("component") - 1).alias("whitened"),
        F.get(explained, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
