"""Group-level row selection: first row per key, and keeping or dropping whole
groups by what any of their rows shows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as the session has shuffle partitions.

    The number is given, so adaptive execution doesn't join partitions again: what one task
    holds depends on that setting, not on the number of cores.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of each key by ``order`` (NULL keys form their own group).

    ``row_number() == 1`` lets Spark cut each group to one row before the
    shuffle, so a key reported many times costs one row of network traffic
    per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_groups_with(df: DataFrame, key: str, predicate: Column) -> DataFrame:
    """All rows of each group (non-NULL ``key``) that has a row where ``predicate`` holds.

    A left semi join against the distinct matching keys: the key list is
    de-duplicated map-side first, and adaptive execution broadcasts it when its
    measured size is small or splits a skewed key otherwise.
    """
    hits = df.where(predicate & F.col(key).isNotNull()).select(key).distinct()
    return df.join(hits, key, "left_semi")


def drop_groups_with(df: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Rows of groups that have no row where ``predicate`` holds (a NULL
    predicate does not count as a hit)."""
    hits = df.where(predicate & F.col(key).isNotNull()).select(key).distinct()
    return df.join(hits, key, "left_anti")
