"""Consecutive positions in a global sort order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... in ``order`` over the whole DataFrame.

    The sort is range-partitioned and checkpointed to the shared work folder,
    which fixes each row's partition and place. A row's position is then its
    place within its partition plus the row count of all earlier partitions;
    only that per-partition count table (one row per partition) is combined
    and broadcast. No window runs over the whole data.
    """
    work_dir(df.sparkSession)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    marked = fixed.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = marked.groupBy("_part").agg(F.count("*").alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    placed = marked.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop("_part", "_mono", "_offset")
