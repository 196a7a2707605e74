"""Cutting a corpus into shards of equal size, without moving its texts.

Documents stay in the order in which they are stored. Each partition's total size, added up
over the partitions before it, says how much lies before any document; the whole
is cut at equal steps, so every shard is one stretch of the corpus. Only ids of places
and sizes are shuffled.

Results: every row of the input once, repeated rows included, with ``shard`` (from 0) and
``slot``, its place in the shard (from 0, without gaps). A document belongs to the shard
that holds its middle, so a shard's size is off by at most the largest document's. A
document larger than a shard leaves its neighbours empty. Null and empty texts count with ``OVERHEAD``
bytes. An empty table gives no rows. Columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

OVERHEAD = 8  # bytes a document takes beside its text
PLACE_BITS = 33  # of monotonically_increasing_id


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and what a document takes beside it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def into_shards(docs: DataFrame, shards: int = 24, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and ``slot``.

    To write them, ``partitionBy("shard")`` needs no shuffle: a task's rows belong to one
    shard or to a few neighbouring ones.
    """
    # Written once, so that every row keeps its place in all that follows.
    numbered = docs.select(F.struct("*").alias("doc"), document_size(text).alias("size"), F.monotonically_increasing_id().alias("place"))
    placed = saved(numbered.withColumn("part", F.shiftright("place", PLACE_BITS)))
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = Window.orderBy("part")  # one row per partition
    before = totals.select("part", earlier("bytes", parts).alias("bytes_before"), earlier("rows", parts).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = placed.select("part", "place", "size", earlier("size", Window.partitionBy("part").orderBy("place")).alias("within"))
    twice_middle = 2 * (F.col("bytes_before") + F.col("within")) + F.col("size")
    cut = within.join(F.broadcast(before), "part").withColumn("middle", twice_middle * shards)
    # Each partition's stretch of a shard: as many rows as there are partitions and shards, at most.
    stretches = cut.groupBy("part", F.expr("int(middle div (2 * all_bytes))").alias("shard")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.first("rows_before").alias("rows_before")
    )
    row_of = lambda place: F.col("rows_before") + F.col(place) - F.shiftleft("part", PLACE_BITS)
    begin = F.min(row_of("first")).over(Window.partitionBy("shard"))
    stretches = saved(stretches.select(F.col("part").alias("of_part"), "shard", "first", "last", "rows_before", begin.alias("begin")))
    found = placed.join(F.broadcast(stretches), (F.col("part") == F.col("of_part")) & F.col("place").between(F.col("first"), F.col("last")))
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")]
    return found.select(*kept, "shard", (row_of("place") - F.col("begin")).alias("slot"))
