"""Custody intervals: open ends, day spans, releases and their removal.

Day-level tables are large (one row per offense per day held), so every step
here works on intervals of whole days and expands them into days only at the
end. Shuffles therefore move offense rows and segment rows, never day rows:

* duplicate offense rows merge by joining their day intervals per group
  (gaps-and-islands over a window) before any day is generated;
* release gaps are joined per booking to those intervals, and each gap cuts
  an interval into at most two pieces;
* with merged gaps, each booking's released days are merged into islands
  and their complement (the held intervals) is intersected with each stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_code
from ledgerline.settings import MAX_STAY_DAYS

# Sentinel bounds of an unbounded day interval.
FIRST_DAY = "0001-01-01"
LAST_DAY = "9999-12-31"


def day_literal(text: str) -> Column:
    """A date literal built from its text (no round trip through Python dates)."""
    return F.lit(text).cast("date")

TEMPORARY_RELEASE = "TEMPORARY RELEASE"


def timestamp_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def clock_time(as_of: dt.datetime | None) -> dt.datetime:
    """``as_of``, or the current time when none is given."""
    return as_of or dt.datetime.now()


def fill_open_ends(df: DataFrame, columns: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """NULLs in ``columns`` (open custody or billing periods) become ``as_of``."""
    now = timestamp_literal(as_of)
    return df.withColumns({c: F.coalesce(F.col(c), now) for c in columns})


def truncate_to_date(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops the time of day of ``columns``; NULLs stay NULL."""
    return df.withColumns({c: F.to_date(F.col(c)) for c in columns})


def stay_bounds(start: str | Column, end: str | Column, max_days: int | None = MAX_STAY_DAYS) -> tuple[Column, Column, Column]:
    """(first day, last day, valid) of a stay: from the date of ``start`` to the
    date of ``end``, both included, cut after ``max_days`` days (None: never). A NULL
    start or a start date after the end date is not valid."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    first = F.to_date(start)
    last_full = F.to_date(end)
    last = last_full if max_days is None else F.least(last_full, F.date_add(first, max_days - 1))
    valid = first.isNotNull() & last_full.isNotNull() & (first <= last_full)
    return first, last, valid


def explode_days(df: DataFrame, lo: str, hi: str, day: str = "booking_day") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` (both included) of each row."""
    return df.withColumn(day, F.explode(F.sequence(F.col(lo), F.col(hi)))).drop(lo, hi)


def piece_days(lo: Column, hi: Column) -> Column:
    """The days of [lo, hi] as an array; empty when a bound is NULL or lo > hi."""
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def explode_pieces(df: DataFrame, pieces: list[tuple[Column, Column]], day: str = "booking_day") -> DataFrame:
    """One row per day of each (lo, hi) piece; pieces must be disjoint.

    The pieces' days are concatenated into one array and exploded once, so a
    row is copied only for the days it really has."""
    days = F.concat(*[piece_days(lo, hi) for lo, hi in pieces]) if len(pieces) > 1 else piece_days(*pieces[0])
    return df.withColumn(day, F.explode(days))


def explode_intervals(df: DataFrame, pieces: list[tuple[Column, Column]]) -> DataFrame:
    """One row per (lo, hi) piece of each row that has a day, as ``lo`` and ``hi``."""
    rows = F.array(*[F.struct(lo.alias("lo"), hi.alias("hi")) for lo, hi in pieces])
    return df.select("*", F.inline(F.filter(rows, lambda piece: piece["lo"] <= piece["hi"])))


def expand_days(df: DataFrame, start: str, end: str, max_days: int | None = MAX_STAY_DAYS, day: str = "booking_day") -> DataFrame:
    """One row per calendar day of each row's stay (repeated rows repeat)."""
    first, last, valid = stay_bounds(start, end, max_days)
    spans = df.where(valid).withColumns({"_lo": first, "_hi": last})
    return explode_days(spans, "_lo", "_hi", day)


def merge_intervals(df: DataFrame, keys: Sequence[str], lo: str, hi: str, any_of: Sequence[str] = ()) -> DataFrame:
    """Unions the day intervals [lo, hi] of each group of ``keys`` into disjoint,
    non-adjacent intervals (NULL keys group together). The flags that ``any_of`` names
    hold for a union if they do for any interval in it.

    Gaps-and-islands: ordered by start, an interval opens a new island when it
    begins after the day following the furthest end seen so far. Repeated
    intervals are dropped map-side first (a union ignores them); the window
    and the final grouping share one shuffle on ``keys``.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(lo), F.col(hi))
    reached = df.select(*keys, lo, hi, *any_of).distinct().withColumn("_reach", F.max(F.col(hi)).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    reach = F.col("_reach")
    flagged = reached.withColumn("_opens", F.when(reach.isNull() | (F.col(lo) > F.date_add(reach, 1)), 1).otherwise(0))
    numbered = flagged.withColumn("_island", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_island").agg(
        F.min(lo).alias(lo), F.max(hi).alias(hi), *(F.max(flag).alias(flag) for flag in any_of)
    ).drop("_island")


def new_days(df: DataFrame, keys: Sequence[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Each distinct interval of a group of ``keys``, how many ``copies`` it has, and
    ``new_lo``, its first day that no interval before it covers.

    The stretches from ``new_lo`` to ``hi`` are disjoint and together all days of the
    group, also within any range of days (a stretch is empty if ``new_lo`` is after
    ``hi``). So distinct days can be counted without making a row for any of them.
    """
    counted = df.groupBy(*keys, lo, hi).agg(F.count("*").alias("copies"))
    earlier = Window.partitionBy(*keys).orderBy(lo, hi).rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("new_lo", F.greatest(F.col(lo), F.date_add(F.max(hi).over(earlier), 1)))


def offense_spans(offenses: DataFrame, keys: Sequence[str], max_days: int | None = MAX_STAY_DAYS) -> DataFrame:
    """Distinct custody days of each group of identical ``keys`` as disjoint intervals.

    Rows that agree on ``keys`` (every column but the booking time, the end
    included) share their days. A stay not cut by the day limit ends on the
    shared end date, so the union of such stays is one interval from the
    earliest start: a hash aggregate whose partial step merges copies before
    the shuffle, so even a group of copies holding a large share of all rows
    costs one row per task. Only stays longer than the limit (cut stays end on
    different days) take the exact gaps-and-islands path, after their copies
    are merged the same way.
    """
    first, last, valid = stay_bounds("in_date", "out_date", max_days)
    cut = last < F.to_date(F.col("out_date"))
    stays = offenses.where(valid).select(*keys, first.alias("span_lo"), last.alias("span_hi"), cut.alias("_cut"))
    per_group = stays.groupBy(*keys).agg(
        F.min(F.when(~F.col("_cut"), F.col("span_lo"))).alias("_full_lo"), F.max("_cut").alias("_any_cut")
    )
    end = F.to_date(F.col("out_date"))
    plain = per_group.where(~F.col("_any_cut")).select(*keys, F.col("_full_lo").alias("span_lo"), end.alias("span_hi"))
    uncut_part = per_group.where(F.col("_any_cut") & F.col("_full_lo").isNotNull()).select(
        *keys, F.col("_full_lo").alias("span_lo"), end.alias("span_hi")
    )
    cut_part = stays.where(F.col("_cut")).select(*keys, "span_lo", "span_hi")
    merged = merge_intervals(uncut_part.unionByName(cut_part), keys, "span_lo", "span_hi")
    return plain.unionByName(merged)


def with_neighbors(segments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each segment with the previous segment's release and the next segment's
    arrival in its booking, ordered by arrival, release and type (NULLs first).

    Open releases are ``as_of``. A NULL booking has no neighbours. Identical
    segments are each other's neighbours; they are counted map-side first, so
    the ordering window runs over distinct segments and a large group of copies
    costs one row, then the copies are restored with their neighbours.
    """
    filled = fill_open_ends(segments, ["credit_release_dt"], as_of)
    cols = ["booking_number", "credit_arrive_dt", "credit_release_dt", "release_type"]
    counted = filled.groupBy(*cols).agg(F.count("*").alias("_copies"))
    # Segments without a booking have no neighbours; a hash spreads them over the tasks.
    alone = F.when(F.col("booking_number").isNull(), F.xxhash64(*cols))
    w = Window.partitionBy("booking_number", alone).orderBy(
        F.col("credit_arrive_dt").asc_nulls_first(),
        F.col("credit_release_dt").asc_nulls_first(),
        F.col("release_type").asc_nulls_first(),
    )
    framed = counted.withColumns(
        {"_prev": F.lag("credit_release_dt").over(w), "_next": F.lead("credit_arrive_dt").over(w)}
    )
    copies = framed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    keyed = F.col("booking_number").isNotNull()
    first_copy = F.col("_copy") == 1
    last_copy = F.col("_copy") == F.col("_copies")
    return copies.select(
        *cols,
        F.when(keyed, F.when(first_copy, F.col("_prev")).otherwise(F.col("credit_release_dt"))).alias("previous_credit_released"),
        F.when(keyed, F.when(last_copy, F.col("_next")).otherwise(F.col("credit_arrive_dt"))).alias("next_credit_arrived"),
    )


def release_gaps(segments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Temporary releases with the previous release and the next return, as dates.

    The neighbours are found among all segments before the release filter,
    since a return may be a segment of any type.
    """
    n = with_neighbors(segments, as_of)
    temporary = n.where(normalize_code("release_type") == F.lit(TEMPORARY_RELEASE))
    return temporary.select(
        F.to_date("previous_credit_released").alias("previous_credit_released"),
        "booking_number",
        F.to_date("credit_arrive_dt").alias("credit_arrive_dt"),
        F.to_date("credit_release_dt").alias("credit_release_dt"),
        "release_type",
        F.to_date("next_credit_arrived").alias("next_credit_arrived"),
    )


def released_intervals(gaps: DataFrame) -> DataFrame:
    """Days each gap spends out of custody: strictly after the release and
    strictly before the return (or for good when there is none). Empty
    intervals are dropped."""
    lo = F.date_add(F.col("credit_release_dt"), 1)
    hi = F.coalesce(F.date_sub(F.col("next_credit_arrived"), 1), day_literal(LAST_DAY))
    out = gaps.where(F.col("booking_number").isNotNull() & F.col("credit_release_dt").isNotNull())
    return out.select("booking_number", lo.alias("out_lo"), hi.alias("out_hi")).where(F.col("out_lo") <= F.col("out_hi"))


def held_intervals(gaps: DataFrame) -> DataFrame:
    """Per booking with release days, the maximal intervals outside every release."""
    islands = merge_intervals(released_intervals(gaps), ["booking_number"], "out_lo", "out_hi")
    w = Window.partitionBy("booking_number").orderBy("out_lo")
    framed = islands.withColumns({"_prev_hi": F.lag("out_hi").over(w), "_next_lo": F.lead("out_lo").over(w)})
    before = F.struct(
        F.coalesce(F.date_add(F.col("_prev_hi"), 1), day_literal(FIRST_DAY)).alias("lo"),
        F.date_sub(F.col("out_lo"), 1).alias("hi"),
    )
    last_one = F.col("_next_lo").isNull() & (F.col("out_hi") < day_literal(LAST_DAY))
    after = F.struct(F.date_add(F.col("out_hi"), 1).alias("lo"), day_literal(LAST_DAY).alias("hi"))
    pieces = F.when(last_one, F.array(before, after)).otherwise(F.array(before))
    held = framed.select("booking_number", F.inline(pieces))
    return held.where(F.col("lo") <= F.col("hi"))


def _pieces(spans: DataFrame, pieces: Column) -> DataFrame:
    out = spans.withColumn("_pieces", pieces).select("*", F.inline("_pieces")).drop("_pieces", "span_lo", "span_hi")
    return out.where(F.col("lo") <= F.col("hi")).withColumnsRenamed({"lo": "span_lo", "hi": "span_hi"})


def exclude_gaps(spans: DataFrame, gaps: DataFrame) -> DataFrame:
    """Tests each release separately: every gap of the booking gives one copy of
    the span's days on or before its release, or on or after its return.

    A span of a booking without gaps passes once. With k gaps a held day
    appears k times and a released day k - 1 times.
    """
    g = gaps.where(F.col("booking_number").isNotNull()).select(
        "booking_number", F.col("credit_release_dt").alias("_rel"), F.col("next_credit_arrived").alias("_next")
    )
    joined = spans.join(g, "booking_number", "left")
    lo, hi, rel, nxt = F.col("span_lo"), F.col("span_hi"), F.col("_rel"), F.col("_next")
    whole = F.struct(lo.alias("lo"), hi.alias("hi"))
    before = F.struct(lo.alias("lo"), F.least(hi, rel).alias("hi"))
    after = F.struct(F.greatest(lo, nxt, F.date_add(rel, 1)).alias("lo"), hi.alias("hi"))
    pieces = (
        F.when(F.col("_rel").isNull() & F.col("_next").isNull(), F.array(whole))
        .when(nxt.isNull(), F.array(before))
        .otherwise(F.array(before, after))
    )
    return _pieces(joined, pieces).drop("_rel", "_next")


def exclude_gaps_merged(spans: DataFrame, gaps: DataFrame) -> DataFrame:
    """Removes every released day once: a day stays when no gap of its booking
    has it strictly between release and return."""
    held = held_intervals(gaps).select("booking_number", F.col("lo").alias("_held_lo"), F.col("hi").alias("_held_hi"))
    joined = spans.join(held, "booking_number", "left")
    has = F.col("_held_lo").isNotNull()
    piece = F.struct(
        F.when(has, F.greatest(F.col("span_lo"), F.col("_held_lo"))).otherwise(F.col("span_lo")).alias("lo"),
        F.when(has, F.least(F.col("span_hi"), F.col("_held_hi"))).otherwise(F.col("span_hi")).alias("hi"),
    )
    return _pieces(joined, F.array(piece)).drop("_held_lo", "_held_hi")


def interval_days(lo: Column, hi: Column) -> Column:
    """Number of days of [lo, hi], both included; 0 if ``lo`` is after ``hi``."""
    return F.greatest(F.datediff(hi, lo) + 1, F.lit(0)).cast("long")
