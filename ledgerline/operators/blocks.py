"""Day counts over blocks of days: months as bit masks, and blocks of 1, 2, 4, ... days.

Both stand in for one row per day: a stay of a month is one number, and a stay of n days is at most
two blocks of each length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_LENGTHS = 22  # up to 2**21 days


def month_days(intervals: DataFrame, keys: Sequence[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Per ``keys`` and ``month``, the days that any of the group's intervals covers: bit 0 is the first
    day. Overlapping and repeated intervals merge in the map-side part of the aggregate."""
    first_of = lambda day: F.to_date(F.trunc(day, "month"))
    months = intervals.select(*keys, lo, hi, F.explode(F.sequence(first_of(lo), first_of(hi), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    first, last = F.greatest(lo, "month"), F.least(F.col(hi), F.last_day("month"))
    placed = months.select(*keys, "month", F.datediff(first, "month").alias("_from"), (F.datediff(last, first) + 1).alias("_days"))
    return placed.groupBy(*keys, "month").agg(F.expr("bit_or(shiftleft(shiftleft(1L, _days) - 1L, _from))").alias("days"))


def shared_days(days: DataFrame, group: Sequence[str], sharer: str) -> DataFrame:
    """How many of a sharer's days it has to itself, how many with one other, and so on: ``group``,
    ``sharer``, ``sharers`` and ``n_days``.

    ``days`` has one mask per group and sharer, as ``month_days`` makes them. ``at_least[i]`` holds the days that
    more than i sharers have; it is built up sharer by sharer.
    """
    together = days.groupBy(*group).agg(F.collect_list(F.struct(F.col(sharer).alias("sharer"), "days")).alias("parts"))
    at_least = F.expr(
        """aggregate(parts, array_repeat(0L, size(parts)), (held, part) ->
             transform(held, (level, i) -> level | (part.days & if(i = 0, -1L, get(held, i - 1)))))"""
    )
    counts = F.expr(
        """flatten(transform(parts, part -> transform(at_least, (level, i) -> struct(part.sharer AS sharer, i + 1 AS sharers,
             bit_count(part.days & level & ~coalesce(get(at_least, i + 1), 0L)) AS n_days))))"""
    )
    return together.withColumn("at_least", at_least).select(*group, F.inline(counts)).where("n_days > 0").withColumnRenamed("sharer", sharer)


def day_blocks(lo: str | Column, hi: str | Column) -> Column:
    """The days from ``lo`` to ``hi`` as an array of blocks (``length``, a power of two as its exponent,
    and ``number``), each as long as possible and none overlapping another."""
    first, last = F.unix_date(lo), F.unix_date(hi)

    def of_length(exponent: Column) -> Column:
        # Whole blocks inside; a block whose other half is inside too belongs to the next length.
        length = F.call_function("shiftleft", F.lit(1), exponent)
        low, high = F.floor((first + length - 1) / length), F.floor((last + 1) / length) - 1
        block = lambda number: F.struct(exponent.alias("length"), number.cast("long").alias("number"))
        left, right = (low <= high) & (F.pmod(low, F.lit(2)) == 1), (low <= high) & (F.pmod(high, F.lit(2)) == 0)
        return F.filter(F.array(F.when(left, block(low)), F.when(right, block(high))), lambda found: found.isNotNull())

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BLOCK_LENGTHS - 1)), of_length))


def block_days(length: str, number: str) -> Column:
    """The days of a block, as an array."""
    return F.expr(f"transform(sequence(0, shiftleft(1, {length}) - 1), i -> date_from_unix_date(int({number} * shiftleft(1, {length}) + i)))")
