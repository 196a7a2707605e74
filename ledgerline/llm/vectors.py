"""Whole-number vectors and sums over them, shared by the operators on embeddings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import slices

STEPS_PER_UNIT = 256
SUMS_AT_ONCE = 64


def is_whole(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    finite = lambda entry: entry.isNotNull() & (F.abs(entry.cast("double")) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite)


def integer_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``x``, the vector in whole steps of 1/256, of rows without missing or infinite entries."""
    step = lambda entry: F.floor(entry.cast("double") * STEPS_PER_UNIT)
    kept = vectors.where(is_whole(F.col(vector)))
    return kept.select(F.col(key).alias("id"), F.transform(vector, step).alias("x"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` numbers as one array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def add_up(rows: DataFrame, view: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum, over all batches of ``rows``, of the table that ``view`` makes of a batch's ``x``.

    Every task adds up its own batches; Spark adds the tasks' tables. The driver gets one
    table, whose size does not depend on the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in slices(batch):
                table = view(matrix(part.column(0), size))
                total = table if total is None else total + table
        if total is not None:
            for row, values in enumerate(total):
                for at in range(0, len(values), SUMS_AT_ONCE):
                    yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "at": pa.array([at], pa.int32()), "part": [values[at : at + SUMS_AT_ONCE]]})

    parts = rows.select("x").mapInArrow(run, f"row int, at int, part array<{kind}>")
    sums = F.array(*(F.sum(F.get("part", F.lit(i))) for i in range(SUMS_AT_ONCE)))
    found: dict[int, list] = {}
    for row in sorted(parts.groupBy("row", "at").agg(sums.alias("part")).collect()):
        found.setdefault(row.row, []).extend(value for value in row.part if value is not None)
    return np.array([found[row] for row in sorted(found)])


def covariance(rows: DataFrame, size: int, mean: np.ndarray, count: int, view: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> np.ndarray:
    """Covariance (divisor ``count``) of what ``view`` makes of each ``x``, centred on ``mean`` before multiplying."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = view(x) - mean
        return centred.T @ centred

    return add_up(rows, products, size) / count
