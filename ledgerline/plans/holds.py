"""Hold-day jobs and court reports over a data folder.

Inputs: ``booking_offenses`` (one row per offense of a booking) and
``custody_segments`` (unbroken stays within a booking). The hold-day table
holds one row per eligible custody day of each offense; the court reports
count people and days from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_notes as clean_notes_col
from ledgerline.functions.text import mentions_recognizance as pr_col, normalize_code, split_list
from ledgerline.operators import blocks as bl
from ledgerline.operators import holds as hd
from ledgerline.operators import intervals as iv
from ledgerline.operators.tokens import request_tokens
from ledgerline.schemas import BOOKING_OFFENSES, HOLD_DATE_COLUMNS, HOLD_DAY_COLUMNS
from ledgerline.session import new_table_path
from ledgerline.settings import AS_OF, COURTS, MAX_STAY_DAYS, REPORT_END, REPORT_START
from ledgerline.sources import sinks
from ledgerline.sources.jdbc import balanced_ranges
from ledgerline.sources.tables import load

BOOKING_COLUMNS = [f.name for f in BOOKING_OFFENSES.fields]


def _offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "booking_offenses")


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "custody_segments")


def _filled(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return iv.fill_open_ends(_offenses(spark, data_dir), ["out_date", "billing_end_date"], as_of)


def _spans(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return hd.offense_day_spans(_offenses(spark, data_dir), as_of)


def _gaps(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return iv.release_gaps(_segments(spark, data_dir), as_of)


# ---------------------------------------------------------------- step by step


def fill_open_ends(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Open custody and billing periods end at the run's clock time."""
    return _filled(spark, data_dir, as_of).select(*BOOKING_COLUMNS)


def truncate_to_date(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Offense, sentence and billing timestamps as calendar dates."""
    dated = iv.truncate_to_date(_filled(spark, data_dir, as_of), HOLD_DATE_COLUMNS)
    return dated.select(
        "inmate_number", "booking_number", "offense_number", "in_date", "out_date", "offense_date", "date_of_dispo",
        *HOLD_DATE_COLUMNS[1:],
    )


def expand_days(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per calendar day of each offense row's stay."""
    rows = _filled(spark, data_dir, as_of).select("booking_number", "offense_number", "in_date", "out_date")
    return iv.expand_days(rows, "in_date", "out_date", MAX_STAY_DAYS)


def distinct_days(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Day rows per offense with repeats (and rows differing only in booking time) merged."""
    return hd.day_rows(_spans(spark, data_dir, as_of))


def release_gaps(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Temporary releases with previous release and next return, per booking."""
    return _gaps(spark, data_dir, as_of)


def exclude_gaps(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Day rows with released days removed, each release tested separately."""
    return hd.day_rows(iv.exclude_gaps(_spans(spark, data_dir, as_of), _gaps(spark, data_dir, as_of)))


def exclude_gaps_merged(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Day rows with every released day removed, each held day once."""
    return hd.day_rows(iv.exclude_gaps_merged(_spans(spark, data_dir, as_of), _gaps(spark, data_dir, as_of)))


def clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense notes on one line: CR and LF become spaces."""
    return _offenses(spark, data_dir).select("booking_number", "offense_number", clean_notes_col("offense_notes").alias("offense_notes"))


def mentions_recognizance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense notes flagged for personal recognizance, standard and bare-token tests."""
    notes = clean_notes(spark, data_dir)
    return notes.select(
        "*",
        F.coalesce(pr_col("offense_notes"), F.lit(False)).alias("is_pr"),
        F.coalesce(pr_col("offense_notes", bare_token=True), F.lit(False)).alias("is_pr_bare"),
    )


def filter_recognizance(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Day rows of recognizance offenses limited to the billing period."""
    return hd.eligible_days(_spans(spark, data_dir, as_of), recognizance=True, disposition=False)


def filter_disposition(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Day rows inside a range their disposition allows."""
    return hd.eligible_days(_spans(spark, data_dir, as_of), recognizance=False, disposition=True)


def filter_disposition_guarded(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Disposition ranges with the offense-to-disposition range for sentences only."""
    return hd.eligible_days(_spans(spark, data_dir, as_of), recognizance=False, disposition=True, guard_sentenced=True)


# ---------------------------------------------------------------- the hold-day table


def hold_day_rows(spark: SparkSession, data_dir: str, corrected: bool = False, as_of: dt.datetime = AS_OF, **kwargs) -> DataFrame:
    """The hold-day table's rows (not written)."""
    flags = {"merge_gaps": True, "guard_sentenced": True, "bare_token": True} if corrected else {}
    return hd.hold_days(_offenses(spark, data_dir), _segments(spark, data_dir), as_of, **flags, **kwargs)


def _snapshot(spark: SparkSession, rows: DataFrame, target: str | None, name: str) -> DataFrame:
    target = target or new_table_path(spark, name)
    sinks.write_snapshot(rows, target)
    return spark.read.parquet(target).select(*HOLD_DAY_COLUMNS)


def hold_days(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: dt.datetime = AS_OF, max_days: int | None = MAX_STAY_DAYS
) -> DataFrame:
    """The whole hold-day job; the table's contents are replaced. A stay is cut after
    ``max_days`` days; None keeps them all."""
    return _snapshot(spark, hold_day_rows(spark, data_dir, as_of=as_of, max_days=max_days), target, "hold_days")


def hold_days_corrected(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: dt.datetime = AS_OF, max_days: int | None = MAX_STAY_DAYS
) -> DataFrame:
    """Hold days with each release removed once, sentence-only disposition range
    and bare 'PR' notes recognized; the table's contents are replaced."""
    return _snapshot(spark, hold_day_rows(spark, data_dir, corrected=True, as_of=as_of, max_days=max_days), target, "hold_days_corrected")


def merge_hold_days(
    spark: SparkSession,
    target: str,
    new_extract: DataFrame,
    segments: DataFrame,
    as_of: dt.datetime | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Replaces, in the hold-day table at ``target``, all rows of every booking in
    ``new_extract`` by hold days computed from it; other bookings keep their rows.
    Open stays end at ``as_of``, by default now.

    The table is partitioned by a hash bucket of ``booking_number``; only the
    buckets of bookings in the new extract are rewritten (copy-on-write). The rewrite is
    staged whole before the table is touched: a merge that fails earlier leaves the table
    as it was, and one that is cut off later is completed by the next merge before it
    begins (or by ``sinks.finish_switches``). Merging the
    same extract again with the same ``as_of`` changes nothing.
    """
    sinks.finish_switches(spark, target)
    fresh = sinks.with_bucket(hd.hold_days(new_extract, segments, as_of), "booking_number", buckets)
    touched = sinks.with_bucket(new_extract.select("booking_number").distinct(), "booking_number", buckets)
    # At most ``buckets`` values: they prune the table's partitions by value.
    hit = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    table = spark.read.schema(fresh.select(*HOLD_DAY_COLUMNS, "bucket").schema)
    old = table.parquet(target).where(F.col("bucket").isin(hit))
    kept = old.join(touched.select("booking_number"), "booking_number", "left_anti")
    merged = kept.select(*HOLD_DAY_COLUMNS, "bucket").unionByName(fresh.select(*HOLD_DAY_COLUMNS, "bucket"))
    sinks.switch_partitions(merged, target, "bucket", hit)
    return table.parquet(target).select(*HOLD_DAY_COLUMNS)


def build_hold_day_table(spark: SparkSession, target: str, extract: DataFrame, segments: DataFrame, as_of: dt.datetime | None = None, buckets: int = 64) -> None:
    """Writes the hold-day table from ``extract``, partitioned for later merges."""
    rows = sinks.with_bucket(hd.hold_days(extract, segments, as_of), "booking_number", buckets)
    sinks.write_snapshot(rows, target, partition_by=["bucket"])


def filter_holds(spark: SparkSession, data_dir: str, courts: str = COURTS, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Hold days of the chosen courts within the date range."""
    return hold_day_rows(spark, data_dir, courts=split_list(courts), day_range=(start, end))


# ---------------------------------------------------------------- counts


def hold_intervals(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, **kwargs) -> DataFrame:
    """The hold-day table's days as intervals, with court codes in their standard form."""
    held = hd.hold_intervals(_offenses(spark, data_dir), _segments(spark, data_dir), as_of, **kwargs)
    return held.withColumn("court_code", normalize_code("court_code"))


def _per_court(per_inmate: DataFrame, keys: list[str]) -> DataFrame:
    """Adds up ``rows`` and ``days`` of inmates; days without an inmate number count as rows only."""
    known = F.col("inmate_number").isNotNull()
    return per_inmate.groupBy(*keys).agg(
        F.sum("rows").cast("long").alias("hold_rows"),
        F.coalesce(F.sum(F.when(known, F.col("days"))), F.lit(0)).cast("long").alias("inmate_days"),
        F.count("inmate_number").cast("long").alias("inmates"),
    )


def hold_counts(held: DataFrame) -> DataFrame:
    """Per court: hold_rows, distinct (inmate, day) pairs and distinct inmates.

    Rows are sums of interval lengths and inmate-days come from the new days of each
    inmate's intervals, so a court holding a third of all rows is spread over inmates.
    """
    lo, hi = F.col("lo"), F.col("hi")
    per_inmate = iv.new_days(held, ["court_code", "inmate_number"]).groupBy("court_code", "inmate_number").agg(
        F.sum(F.col("copies") * iv.interval_days(lo, hi)).alias("rows"),
        F.sum(iv.interval_days(F.col("new_lo"), hi)).alias("days"),
    )
    return _per_court(per_inmate, ["court_code"])


def count_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold rows, inmate-days and inmates per court over the whole hold-day table."""
    return hold_counts(hold_intervals(spark, data_dir))


def _chosen_courts(spark: SparkSession, courts: str) -> DataFrame:
    tokens = [(t, None if t is None else t.rstrip(" ").upper()) for t in split_list(courts)]
    return spark.createDataFrame(tokens, "court_code string, court_norm string")


def hold_count_report(spark: SparkSession, data_dir: str, courts: str = COURTS, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """The court report: rows, inmate-days and inmates per chosen court in the range."""
    held = hold_intervals(spark, data_dir, courts=split_list(courts), day_range=(start, end))
    counts = hold_counts(held).withColumnRenamed("court_code", "court_norm")
    chosen = _chosen_courts(spark, courts)
    joined = chosen.join(counts, "court_norm", "left")
    return joined.select(
        "court_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hold_rows", "inmate_days", "inmates")]
    )


def hold_counts_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The court report for every stored request, each with its own courts and range.

    The intervals are merged per court and inmate once; each request then clips those
    that overlap its range and adds up their lengths.
    """
    requests = load(spark, data_dir, "report_requests")
    tokens = request_tokens(requests, "courts").where(F.col("norm").isNotNull() & (F.col("norm") != ""))
    wanted = tokens.select("request_id", F.col("norm").alias("court"), "range_start", "range_end").distinct()
    held = iv.new_days(hold_intervals(spark, data_dir), ["court_code", "inmate_number"])
    start, end, lo, hi = (F.col(c) for c in ("range_start", "range_end", "lo", "hi"))
    overlap = (F.col("court_code") == F.col("court")) & (lo <= end) & (hi >= start) & (start <= end)
    first, last = (lambda lo: F.greatest(lo, start)), F.least(hi, end)
    per_inmate = held.join(wanted, overlap).groupBy("request_id", "court_code", "inmate_number").agg(
        F.sum(F.col("copies") * iv.interval_days(first(lo), last)).alias("rows"),
        F.sum(iv.interval_days(first(F.col("new_lo")), last)).alias("days"),
    )
    wanted = wanted.withColumnRenamed("court", "court_code")
    counts = _per_court(per_inmate, ["request_id", "court_code"])
    out = wanted.select("request_id", "court_code").distinct().join(counts, ["request_id", "court_code"], "left")
    return out.select(
        "request_id", "court_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hold_rows", "inmate_days", "inmates")]
    )


def _year_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hold_intervals(spark, data_dir, day_range=(REPORT_START, REPORT_END)).where(F.col("court_code").isNotNull())


def daily_population_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct inmates each court held on each day of the year.

    Every stretch of an inmate's days adds one on its first day and takes it away after
    its last; a running sum over a court's days gives the population. ``open`` also
    counts stretches without an inmate number, whose days are listed too.
    """
    held = iv.new_days(_year_intervals(spark, data_dir), ["court_code", "inmate_number"]).where("new_lo <= hi")
    known = F.col("inmate_number").isNotNull().cast("long")
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("open"), (known * sign).alias("inmates"))
    changes = held.select("court_code", F.inline(F.array(change(F.col("new_lo"), 1), change(F.date_add("hi", 1), -1))))
    daily = changes.groupBy("court_code", "day").agg(F.sum("open").alias("open"), F.sum("inmates").alias("inmates"))
    by_day = Window.partitionBy("court_code").orderBy("day")  # a court has one row per day at most
    steps = daily.select("court_code", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(c).over(by_day).alias(c) for c in ("open", "inmates")])
    days = F.explode(F.sequence(F.col("day"), F.date_sub("next", 1))).alias("booking_day")
    return steps.where("open > 0").select("court_code", days, "inmates")


def approx_daily_population(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct inmates per court and day.

    Each stretch of days is cut into blocks of 1, 2, 4, ... days, and every block gets one
    HyperLogLog sketch of its inmates, merged map-side. A day's estimate joins the sketches of the few
    blocks that hold it, so there is no row per inmate and day. Small sketches are exact.
    """
    held = _year_intervals(spark, data_dir).select("court_code", "inmate_number", F.inline(bl.day_blocks("lo", "hi")))
    sketches = held.groupBy("court_code", "length", "number").agg(F.hll_sketch_agg("inmate_number", lg_config_k).alias("sketch"))
    daily = sketches.select("court_code", "sketch", F.explode(bl.block_days("length", "number")).alias("booking_day"))
    return daily.groupBy("court_code", "booking_day").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("inmates"))


def court_bed_days(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Bed-days that each court owes per month: a day on which several courts hold an inmate is shared
    equally among them. ``sole_days`` are those on which no other court held the inmate.

    An inmate's days for a court are one bit mask a month; whole numbers of days are added up by the number
    of courts sharing them, and divided last.
    """
    held = hold_intervals(spark, data_dir, as_of=as_of).where("court_code IS NOT NULL")
    masks = bl.month_days(held, ["inmate_number", "court_code"])
    counted = bl.shared_days(masks, ["inmate_number", "month"], "court_code").groupBy("month", "court_code", "sharers").agg(F.sum("n_days").alias("n_days"))
    return counted.groupBy("month", "court_code").agg(
        F.sum(F.col("n_days") / F.col("sharers")).alias("bed_days"), F.coalesce(F.sum(F.when(F.col("sharers") == 1, F.col("n_days"))), F.lit(0)).alias("sole_days")
    )


def average_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and peak daily inmates per court and month; days without holds count as zero."""
    daily = daily_population_by_court(spark, data_dir).withColumn("month", F.trunc("booking_day", "month"))
    monthly = daily.groupBy("court_code", "month").agg(F.sum("inmates").alias("total"), F.max("inmates").alias("peak"))
    days_in_month = (F.datediff(F.last_day("month"), F.col("month")) + 1).cast("double")
    return monthly.select("court_code", "month", (F.col("total") / days_in_month).alias("avg_daily"), F.col("peak").cast("long"))


def peak_population_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day each court held the most inmates (earliest on ties)."""
    daily = daily_population_by_court(spark, data_dir)
    w = Window.partitionBy("court_code").orderBy(F.col("inmates").desc(), F.col("booking_day").asc())
    top = daily.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return top.select("court_code", F.col("booking_day").alias("peak_day"), "inmates")


def _held_days() -> list[Column]:
    """How many days the ``new_days`` of a group have, the first and the last."""
    return [
        F.sum(iv.interval_days(F.col("new_lo"), F.col("hi"))).alias("held_days"),
        F.min("lo").alias("first_day"),
        F.max("hi").alias("last_day"),
    ]


def hold_days_per_inmate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each inmate was held for each court during the year."""
    held = iv.new_days(_year_intervals(spark, data_dir), ["inmate_number", "court_code"])
    return held.groupBy("inmate_number", "court_code").agg(*_held_days())


# ---------------------------------------------------------------- per booking


def _booking_islands(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    first, last, valid = iv.stay_bounds("in_date", "out_date", MAX_STAY_DAYS)
    stays = _filled(spark, data_dir, as_of).where(valid).select("booking_number", first.alias("lo"), last.alias("hi"))
    return iv.merge_intervals(stays, ["booking_number"], "lo", "hi")


def booking_custody_days(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Distinct calendar days in custody per booking, from its merged stays."""
    islands = _booking_islands(spark, data_dir, as_of)
    return islands.groupBy("booking_number").agg(
        F.sum(iv.interval_days(F.col("lo"), F.col("hi"))).alias("custody_days"),
        F.min("lo").alias("first_day"),
        F.max("hi").alias("last_day"),
    )


def overlap_days(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
    """Per booking, the days (``name``) that intervals of both sides cover. Each side's
    intervals (``lo``, ``hi``) are disjoint, so every day counts once."""
    other = b.select("booking_number", F.col("lo").alias("other_lo"), F.col("hi").alias("other_hi"))
    days = iv.interval_days(F.greatest("lo", "other_lo"), F.least("hi", "other_hi"))
    return a.join(other, "booking_number").groupBy("booking_number").agg(F.sum(days).alias(name))


def released_days_per_booking(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Custody days of each booking spent out on temporary release.

    Both sides are disjoint intervals per booking (merged stays and merged
    releases), so summing their overlaps counts each day once.
    """
    islands = _booking_islands(spark, data_dir, as_of)
    gaps = _gaps(spark, data_dir, as_of)
    released = iv.merge_intervals(iv.released_intervals(gaps), ["booking_number"], "out_lo", "out_hi").toDF("booking_number", "lo", "hi")
    released_days = overlap_days(islands, released, "released_days")
    with_gap = gaps.where(F.col("booking_number").isNotNull()).select("booking_number").distinct()
    with_days = islands.select("booking_number").distinct()
    both = with_days.join(with_gap, "booking_number")
    out = both.join(released_days, "booking_number", "left")
    return out.select("booking_number", F.coalesce(F.col("released_days"), F.lit(0)).cast("long").alias("released_days"))


def stay_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Offense rows whose stay cannot be expanded as recorded, written to a
    quarantine table: no start, reversed, or longer than the day limit."""
    rows = _filled(spark, data_dir, as_of)
    in_day, out_day = F.to_date("in_date"), F.to_date("out_date")
    problem = (
        F.when(F.col("in_date").isNull(), F.lit("no_start"))
        .when(in_day > out_day, F.lit("reversed"))
        .when(F.datediff(out_day, in_day) + 1 > MAX_STAY_DAYS, F.lit("over_limit"))
    )
    bad = rows.select("booking_number", "offense_number", "in_date", "out_date", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
    target = quarantine or new_table_path(spark, "stay_quarantine")
    sinks.write_snapshot(bad, target)
    return spark.read.parquet(target)


def open_custody(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Bookings still open at the clock time, with how long each has lasted."""
    rows = _offenses(spark, data_dir)
    is_open = F.col("out_date").isNull()
    per_booking = rows.groupBy("booking_number").agg(
        F.max(is_open).alias("_open"),
        F.min("inmate_number").alias("inmate_number"),
        F.min(F.when(is_open, F.col("in_date"))).alias("first_in"),
        F.count_distinct("offense_number").alias("offenses"),
    )
    days_held = (F.datediff(F.lit(as_of.date()), F.to_date("first_in")) + 1).cast("int")
    return per_booking.where(F.col("_open")).select("booking_number", "inmate_number", "first_in", days_held.alias("days_held"), "offenses")


def hold_days_by_booking_range(
    spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Days each booking was held within a report range, with the first and the last:
    the unit that billing is reconciled against. A day counts once, however many
    offenses or courts it was held for."""
    held = iv.new_days(hold_intervals(spark, data_dir, as_of=as_of, day_range=(start, end)), ["booking_number"])
    return held.groupBy("booking_number").agg(*_held_days())


def transfer_days_per_booking(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Days each booking spent on transfer, and how many of them are hold days, to tell
    transfers apart from temporary releases. Overlapping and repeated segments count once."""
    moved = iv.fill_open_ends(_segments(spark, data_dir), ["credit_release_dt"], as_of).where(
        F.col("booking_number").isNotNull() & (F.lower(F.rtrim("release_type")) == "transfer")
    )
    stays = moved.select("booking_number", F.to_date("credit_arrive_dt").alias("lo"), F.to_date("credit_release_dt").alias("hi")).where("lo <= hi")
    covered = iv.merge_intervals(stays, ["booking_number"], "lo", "hi")
    held = iv.merge_intervals(hold_intervals(spark, data_dir, as_of=as_of), ["booking_number"], "lo", "hi")
    total = covered.groupBy("booking_number").agg(F.sum(iv.interval_days(F.col("lo"), F.col("hi"))).alias("transfer_days"))
    days = total.join(overlap_days(covered, held, "held_days"), "booking_number", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return moved.select("booking_number").distinct().join(days, "booking_number", "left").select("booking_number", count("transfer_days"), count("held_days"))


def balanced_extract_ranges(spark: SparkSession, data_dir: str, most: int = 16) -> DataFrame:
    """Ranges of booking numbers that split the custody segments evenly, for pulling the next
    extract in parallel."""
    return balanced_ranges(_segments(spark, data_dir), "booking_number", most).toDF("first_booking", "last_booking", "segments")
