"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_table_path


def saved(df: DataFrame) -> DataFrame:
    """``df``, written to the shared work folder and read again: later steps neither
    repeat its work nor depend on executors that made it."""
    path = new_table_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its component, for every id in ``links`` (``a``, ``b``).

    Each round hooks every id to its smallest neighbour and that one's, and goes on
    with the links that still join different ids. Nothing is gathered per id but a minimum.
    """
    edges = saved(links.where("a <> b").select("a", "b").distinct())
    roots = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooked = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("root"))
        jump = hooked.select(F.col("id").alias("root"), F.col("root").alias("further"))
        hooked = saved(hooked.join(jump, "root").select("id", F.col("further").alias("root")))
        if roots is None:
            roots = hooked
        else:
            later = hooked.select(F.col("id").alias("root"), F.col("root").alias("further"))
            roots = roots.join(later, "root", "left").select("id", F.coalesce("further", "root").alias("root"))
        to = lambda name: hooked.select(F.col("id").alias(name), F.col("root").alias(f"{name}_root"))
        edges = saved(edges.join(to("a"), "a").join(to("b"), "b").where("a_root <> b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
        if edges.isEmpty():
            return saved(roots)
