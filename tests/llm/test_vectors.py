"""Operators on embeddings and shards, against plain versions; all rows are made up here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.clustering import cluster_vectors
from ledgerline.llm.eigen import leading_eigenpairs
from ledgerline.llm.sharding import OVERHEAD, document_size, into_shards
from ledgerline.llm.whitening import whiten
from ledgerline.session import new_table_path

VECTORS = "vec_id long, embedding array<float>, cluster string, x int"


def made_up_vectors(count: int, size: int, groups: int, seed: int = 1) -> list:
    random = np.random.default_rng(seed)
    middles = random.normal(0, 0.3, (groups, size))
    found = (middles[random.integers(0, groups, count)] + random.normal(0, 0.1, (count, size))).astype(np.float32)
    rows = [(i, vector.tolist(), "mine", i) for i, vector in enumerate(found)]
    return rows + [(count + i, rows[0][1], "copy", 0) for i in range(count // 2)]


def odd_vectors(size: int) -> list:
    return [(-1, None, None, None), (-2, [None] * size, "", 0), (-3, [math.nan] * size, "", 0), (-4, [0.1] * (size - 1) + [math.inf], "", 0), (-5, [0.5] * (size - 1), "", 0), (-6, [], "", 0)]


def whole_steps(vector: list[float]) -> list[int]:
    return [math.floor(float(np.float32(entry)) * 256) for entry in vector]


@pytest.mark.parametrize("kind", ["random", "equal values", "repeated values", "diagonal"])
def test_eigenpairs(kind):
    random = np.random.default_rng(3)
    for size in (1, 2, 3, 7, 64):
        square = random.normal(size=(size, size))
        turn, _ = np.linalg.qr(square)
        some = np.append(np.full(min(size, 3), 5.0), random.random(max(0, size - 3)))
        matrix = {"random": square @ square.T, "equal values": np.eye(size) * 3, "repeated values": turn * some @ turn.T, "diagonal": np.diag(np.arange(size) % 3.0)}[kind]
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_eigenpairs(matrix, 4)
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12 * max(1, np.abs(matrix).max() * size))
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * max(1, np.abs(matrix).max() * size)


def test_clusters_match_plain_k_means(spark):
    rows = made_up_vectors(700, 64, 9)
    found, centroids = cluster_vectors(spark.createDataFrame(rows + odd_vectors(64), VECTORS).repartition(5), clusters=12, rounds=3)
    x = np.array([whole_steps(row[1]) for row in rows])
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    want = x[order[:12]].copy()

    def nearest() -> tuple[np.ndarray, np.ndarray]:
        distances = ((x[:, None] - want[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(3):
        chosen, _ = nearest()
        for c in set(chosen.tolist()):
            want[c] = x[chosen == c].sum(axis=0) // (chosen == c).sum()
    assert (centroids == want).all()
    chosen, distances = nearest()
    assert {row.vec_id: (row.cluster, row.distance) for row in found.collect()} == {row[0]: (c, d) for row, c, d in zip(rows, chosen.tolist(), distances.tolist())}


def test_clusters_of_few_vectors(spark):
    two = spark.createDataFrame([(1, [1.0] * 64, "", 0), (None, [1.0] * 64, "", 0), (3, [-1.0] * 64, "", 0)], VECTORS)
    found, centroids = cluster_vectors(two)
    assert len(centroids) == 3 and {row.distance for row in found.collect()} == {0} and found.count() == 3
    assert cluster_vectors(two.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9] * 64, "", 0)], VECTORS))


def test_whitening_matches_a_plain_version(spark):
    rows = made_up_vectors(400, 10, 4)
    found = whiten(spark.createDataFrame(rows + odd_vectors(10), VECTORS).repartition(4)).collect()
    x = np.array([whole_steps(row[1]) for row in rows])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    spread = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    plain = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {(row.vec_id, row.component): row for row in found}
    assert len(got) == len(found) == len(rows) * 4
    whitened = np.array([[got[row[0], c].whitened for c in range(1, 5)] for row in rows])
    signs = np.sign((whitened * plain).sum(axis=0))
    assert np.abs(whitened - plain * signs).max() < 1e-9
    assert all(int(got[row[0], 1].deviation) == int(((n * v - sums) ** 2).sum()) and got[row[0], 1].n == n for row, v in zip(rows, x))
    assert [got[0, c].explained for c in range(1, 5)] == pytest.approx(values[::-1][:4] / values.sum())
    assert 0 <= got[0, 1].identity_error < 1e-9


def test_whitening_without_variance(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], "", 0), (1, [0.5, 0.25], "", 0)], VECTORS)
    assert [(row.component, row.n, row.deviation, row.whitened) for row in whiten(one).orderBy("component").collect()] == [(1, 1, 0, None)] * 2 + [(2, 1, 0, None)] * 2
    line = spark.createDataFrame([(1, [0.5, 0.25], "", 0), (2, [0.75, 0.25], "", 0)], VECTORS)
    assert [abs(row.whitened) if row.whitened is not None else None for row in whiten(line).orderBy("vec_id", "component").collect()] == [pytest.approx(1), None] * 2
    assert whiten(one.limit(0)).count() == 0


def test_shards_are_even_stretches(spark):
    rows = [(i, "é" * (i * 37 % 200) if i % 7 else None, "mine") for i in range(3000)] + [(5, "same", None)] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7).cache()
    largest = OVERHEAD + 400
    cut = into_shards(docs, 24)
    assert cut.columns == ["doc_id", "text", "shard", "slot"]
    sizes = cut.groupBy("shard").agg(F.sum(document_size()).alias("size"), F.count("*").alias("rows"), F.count_distinct("slot").alias("slots"), F.max("slot").alias("last"), F.min("slot").alias("first")).collect()
    mean = sum(row["size"] for row in sizes) / 24
    assert sorted(row.shard for row in sizes) == list(range(24))
    assert all(abs(row["size"] - mean) <= largest and (row.first, row.last, row.slots) == (0, row.rows - 1, row.rows) for row in sizes)
    assert cut.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() and cut.count() == len(rows)
    # In the order of the input, and so written without a shuffle.
    path = new_table_path(spark, "shards")
    cut.write.partitionBy("shard").parquet(path)
    assert spark.read.parquet(path).count() == len(rows)
    order = [row.doc_id for row in cut.orderBy("shard", "slot").select("doc_id").collect()]
    assert order == [row.doc_id for row in docs.select("doc_id").collect()]


def test_shards_of_little(spark):
    few = spark.createDataFrame([(1, "x" * 1000), (None, None), (3, "")], "doc_id long, text string").coalesce(1)
    assert {(row.doc_id, row.shard, row.slot) for row in into_shards(few, 4).collect()} == {(1, 1, 0), (None, 3, 0), (3, 3, 1)}
    assert into_shards(few.limit(0)).count() == 0
