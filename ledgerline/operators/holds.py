"""Hold-day eligibility: which custody days of an offense count as a hold.

A day row counts when (a) it was not spent out on temporary release, (b) for
offenses released on personal recognizance, it lies in the billing period,
and (c) it lies in one of the date ranges its disposition allows. Every test
is turned into intervals per offense row, so only eligible days are ever
generated: no day row is made and then dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_notes, in_list, mentions_recognizance, normalize_code
from ledgerline.operators import intervals as iv
from ledgerline.schemas import HOLD_DATE_COLUMNS, HOLD_DAY_COLUMNS, OFFENSE_DAY_KEYS
from ledgerline.settings import MAX_STAY_DAYS

SENTENCED_CODE = "SEN"


def _date(c: str) -> Column:
    return F.to_date(F.col(c))


def disposition_ranges(guard_sentenced: bool = False) -> list[tuple[Column, Column, Column]]:
    """(applies, from, to) of the four disposition cases, as calendar dates.

    1. pending (blank, not NULL): offense date (else billing start) to billing end;
    2a. sentenced: sentence start to projected completion (else billing end);
    2b. any disposition, NULL included: offense date to disposition date (else
        sentence start); with ``guard_sentenced`` only for sentenced offenses;
    3. any other non-NULL disposition: offense date to disposition date.

    A bound that is NULL admits no day.
    """
    disp = F.col("disposition")
    blank = disp.isNotNull() & (F.rtrim(disp) == F.lit(""))
    sentenced = F.coalesce(normalize_code(disp) == F.lit(SENTENCED_CODE), F.lit(False))
    other = disp.isNotNull() & ~blank & ~sentenced
    case_2b = sentenced if guard_sentenced else F.lit(True)
    return [
        (blank, F.coalesce(_date("offense_date"), _date("billing_start_date")), _date("billing_end_date")),
        (sentenced, _date("sentence_start_date"), F.coalesce(_date("sent_prj_cmp_dt"), _date("billing_end_date"))),
        (case_2b, _date("offense_date"), F.coalesce(_date("date_of_dispo"), _date("sentence_start_date"))),
        (other, _date("offense_date"), _date("date_of_dispo")),
    ]


def disposition_intervals(guard_sentenced: bool = False) -> tuple[tuple[Column, Column], tuple[Column, Column]]:
    """The four cases as two intervals per offense whose union is exactly the
    allowed days (NULL bounds where none applies).

    Cases 1 and 2a never apply together (blank against sentenced). Without the
    guard, case 2b applies to every row and contains case 3 (same start, and the
    same end whenever case 3 has one); with it, 2b and 3 never apply together.
    So the first interval is case 1 or 2a and the second case 2b or 3.
    """
    c1, c2a, c2b, c3 = disposition_ranges(guard_sentenced)

    def pick(*cases):
        lo = hi = None
        for applies, a, b in cases:
            lo = F.when(applies, a) if lo is None else lo.when(applies, a)
            hi = F.when(applies, b) if hi is None else hi.when(applies, b)
        return lo, hi

    second = pick(c2b, c3) if guard_sentenced else (c2b[1], c2b[2])
    return pick(c1, c2a), second


def offense_day_spans(offenses: DataFrame, as_of: dt.datetime, max_days: int | None = MAX_STAY_DAYS) -> DataFrame:
    """The distinct custody days of each offense row, as disjoint spans.

    Open stays and billing periods end at ``as_of`` first; rows that differ
    only in booking time share their days.
    """
    filled = iv.fill_open_ends(offenses, ["out_date", "billing_end_date"], as_of)
    return iv.offense_spans(filled, OFFENSE_DAY_KEYS, max_days)


def day_rows(spans: DataFrame) -> DataFrame:
    """Day rows in the column order of the hold-day tables."""
    return iv.explode_days(spans, "span_lo", "span_hi").select(*HOLD_DAY_COLUMNS)


def eligible_pieces(
    spans: DataFrame,
    recognizance: bool = True,
    disposition: bool = True,
    guard_sentenced: bool = False,
    bare_token: bool = False,
    day_range: tuple[dt.date, dt.date] | None = None,
) -> tuple[DataFrame, list[tuple[Column, Column]]]:
    """``spans`` and, as (first day, last day) columns of it, the days that pass the
    chosen tests; notes are cleaned when the recognizance test runs.

    The tests become intervals before any day exists: each span is capped by
    the report range and, for a recognizance offense, its billing period, then
    intersected with the two disposition intervals. Their union is cut into at
    most three disjoint pieces (the first interval, and the parts of the second
    before and after it), so no day is tested or dropped afterwards.
    """
    out = spans
    cap_lo, cap_hi = F.col("span_lo"), F.col("span_hi")
    if recognizance:
        out = out.withColumn("offense_notes", clean_notes("offense_notes"))
        out = out.withColumn("_is_pr", F.coalesce(mentions_recognizance("offense_notes", bare_token), F.lit(False)))
        pr = F.col("_is_pr")
        out = out.where(~pr | _date("billing_start_date").isNotNull())
        cap_lo = F.when(pr, F.greatest(cap_lo, _date("billing_start_date"))).otherwise(cap_lo)
        cap_hi = F.when(pr, F.least(cap_hi, _date("billing_end_date"))).otherwise(cap_hi)
    if day_range is not None:
        cap_lo = F.greatest(cap_lo, F.lit(day_range[0]))
        cap_hi = F.least(cap_hi, F.lit(day_range[1]))
    out = out.withColumns({"_cap_lo": cap_lo, "_cap_hi": cap_hi})
    if not disposition:
        return out, [(F.col("_cap_lo"), F.col("_cap_hi"))]
    (a_lo, a_hi), (b_lo, b_hi) = disposition_intervals(guard_sentenced)
    lo, hi = F.col("_cap_lo"), F.col("_cap_hi")

    def capped(x_lo, x_hi):
        ok = x_lo.isNotNull() & x_hi.isNotNull()
        return F.when(ok, F.greatest(x_lo, lo)), F.when(ok, F.least(x_hi, hi))

    a1, a2 = capped(a_lo, a_hi)
    b1, b2 = capped(b_lo, b_hi)
    out = out.withColumns({"_a_lo": a1, "_a_hi": a2, "_b_lo": b1, "_b_hi": b2})
    a_lo, a_hi, b_lo, b_hi = (F.col(c) for c in ("_a_lo", "_a_hi", "_b_lo", "_b_hi"))
    has_a = F.coalesce(a_lo <= a_hi, F.lit(False))
    return out, [
        (a_lo, a_hi),
        (b_lo, F.when(has_a, F.least(b_hi, F.date_sub(a_lo, 1))).otherwise(b_hi)),
        (F.when(has_a, F.greatest(b_lo, F.date_add(a_hi, 1))), b_hi),
    ]


def eligible_days(spans: DataFrame, **tests) -> DataFrame:
    """One row per day that passes the tests of ``eligible_pieces``."""
    return iv.explode_pieces(*eligible_pieces(spans, **tests)).select(*HOLD_DAY_COLUMNS)


def hold_days(
    offenses: DataFrame,
    segments: DataFrame,
    as_of: dt.datetime | None = None,
    merge_gaps: bool = False,
    guard_sentenced: bool = False,
    bare_token: bool = False,
    day_range: tuple[dt.date, dt.date] | None = None,
    courts: Sequence[str] | None = None,
    max_days: int | None = MAX_STAY_DAYS,
) -> DataFrame:
    """Eligible hold days per offense, with offense, sentence and billing dates
    as calendar dates. Stays and releases still open end at ``as_of``, by default now.

    By default each release is tested on its own (so bookings with several
    releases keep repeated days), the offense-to-disposition range admits every disposition, and notes that are
    exactly 'PR' are not recognizance. ``merge_gaps``, ``guard_sentenced`` and
    ``bare_token`` change that. ``day_range`` and
    ``courts`` restrict the result the way the court report does, before any
    day is generated.
    """
    if courts is not None:
        offenses = offenses.where(in_list("court_code", courts))
    as_of = iv.clock_time(as_of)
    spans = offense_day_spans(offenses, as_of, max_days)
    gaps = iv.release_gaps(segments, as_of)
    pieces = iv.exclude_gaps_merged(spans, gaps) if merge_gaps else iv.exclude_gaps(spans, gaps)
    days = eligible_days(pieces, guard_sentenced=guard_sentenced, bare_token=bare_token, day_range=day_range)
    return iv.truncate_to_date(days, HOLD_DATE_COLUMNS)


def hold_intervals(
    offenses: DataFrame,
    segments: DataFrame,
    as_of: dt.datetime | None = None,
    day_range: tuple[dt.date, dt.date] | None = None,
    courts: Sequence[str] | None = None,
    max_days: int | None = MAX_STAY_DAYS,
) -> DataFrame:
    """The days of ``hold_days`` as intervals: ``inmate_number``, ``booking_number``,
    ``court_code``, ``lo`` and ``hi``. Reports count from these, without day rows."""
    if courts is not None:
        offenses = offenses.where(in_list("court_code", courts))
    as_of = iv.clock_time(as_of)
    spans = iv.exclude_gaps(offense_day_spans(offenses, as_of, max_days), iv.release_gaps(segments, as_of))
    held = iv.explode_intervals(*eligible_pieces(spans, day_range=day_range))
    return held.select("inmate_number", "booking_number", "court_code", "lo", "hi")
