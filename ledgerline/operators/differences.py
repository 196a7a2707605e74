"""What tells two tables apart, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADD, REMOVE = "add", "remove"


def row_changes(present: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows to ``add`` to ``present`` and to ``remove`` from it so that it equals ``wanted``.

    Both have the same columns. NULLs are equal, and a row found twice more often is returned twice. One
    aggregate does it: copies are counted before the shuffle, so none of them costs more than a row per task.
    """
    columns = wanted.columns
    signed = wanted.withColumn("_more", F.lit(1)).union(present.select(*columns).withColumn("_more", F.lit(-1)))
    counted = signed.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")
    change = F.when(F.col("_more") > 0, ADD).otherwise(REMOVE).alias("change")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_more").cast("int")))).select(change, *columns)
