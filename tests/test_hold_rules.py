"""Hold-day rules on small hand-built custody rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ledgerline.functions.text import mentions_recognizance
from ledgerline.operators import holds as hd
from ledgerline.operators import intervals as iv
from ledgerline.schemas import BOOKING_OFFENSES, CUSTODY_SEGMENTS

# The custody rows and notes in this file are made up for the tests.

AS_OF = dt.datetime(2016, 2, 10, 12, 0)


def jan(day, hour=0):
    return dt.datetime(2016, 1, day, hour)


def offense(booking=1, in_date=None, out_date=None, **kw):
    row = {f.name: None for f in BOOKING_OFFENSES.fields}
    row.update(inmate_number=100, last_nm="DOE", first_nm="J", booking_number=booking, offense_number=1,
               in_date=in_date, out_date=out_date, billing_start_date=jan(1), billing_end_date=jan(31))
    row.update(kw)
    return tuple(row[f.name] for f in BOOKING_OFFENSES.fields)


def days_of(df):
    return Counter(r.booking_day.day if r.booking_day.month == 1 and r.booking_day.year == 2016 else r.booking_day for r in df.collect())


def spans(spark, rows):
    return hd.offense_day_spans(spark.createDataFrame(rows, BOOKING_OFFENSES), AS_OF)


@pytest.mark.parametrize(
    "in_date,out_date,expected",
    [
        (jan(1, 23), jan(3, 1), {1: 1, 2: 1, 3: 1}),
        (jan(1, 18), jan(1, 6), {1: 1}),
        (jan(3), jan(1), {}),
        (None, jan(3), {}),
    ],
)
def test_day_expansion(spark, in_date, out_date, expected):
    assert days_of(hd.day_rows(spans(spark, [offense(in_date=in_date, out_date=out_date)]))) == expected


def test_open_stay_ends_at_clock_time(spark):
    got = days_of(hd.day_rows(spans(spark, [offense(in_date=dt.datetime(2016, 2, 8), out_date=None)])))
    assert sorted(got) == [dt.date(2016, 2, 8), dt.date(2016, 2, 9), dt.date(2016, 2, 10)]


def test_long_stay_is_cut_after_limit(spark):
    got = hd.day_rows(spans(spark, [offense(in_date=dt.datetime(1980, 1, 1), out_date=None)])).collect()
    assert len(got) == 10_000 and max(r.booking_day for r in got) == dt.date(2007, 5, 18)


def test_rows_differing_in_booking_time_share_days(spark):
    rows = [offense(in_date=jan(1), out_date=jan(3)), offense(in_date=jan(2), out_date=jan(3)), offense(in_date=jan(1), out_date=jan(3))]
    assert days_of(hd.day_rows(spans(spark, rows))) == {1: 1, 2: 1, 3: 1}


def test_cut_stays_union_exactly(spark):
    # Two copies differing in booking time, both longer than the limit: their
    # cut stays overlap only partly, and the union must hold every day once.
    rows = [offense(in_date=dt.datetime(1970, 1, 1), out_date=None), offense(in_date=dt.datetime(1990, 1, 1), out_date=None)]
    got = hd.day_rows(spans(spark, rows)).collect()
    end = AS_OF.date()
    expected = set()
    for start in (dt.date(1970, 1, 1), dt.date(1990, 1, 1)):
        expected |= {start + dt.timedelta(days=i) for i in range(10_000) if start + dt.timedelta(days=i) <= end}
    assert Counter(r.booking_day for r in got) == Counter(expected)


def segment(booking, arrive, release, kind):
    return (booking, arrive, release, kind)


GAP_CASES = [
    ([], {d: 1 for d in range(1, 11)}, {d: 1 for d in range(1, 11)}),
    ([(3, 4)], {d: 1 for d in range(1, 11)}, {d: 1 for d in range(1, 11)}),
    ([(3, 6)], {d: 1 for d in [1, 2, 3, 6, 7, 8, 9, 10]}, {d: 1 for d in [1, 2, 3, 6, 7, 8, 9, 10]}),
    ([(3, None)], {1: 1, 2: 1, 3: 1}, {1: 1, 2: 1, 3: 1}),
    ([(3, 6), (7, 9)], {**{d: 2 for d in range(1, 11)}, 4: 1, 5: 1, 8: 1}, {d: 1 for d in [1, 2, 3, 6, 7, 9, 10]}),
]


@pytest.mark.parametrize("gaps,default,merged", GAP_CASES)
def test_release_gaps(spark, gaps, default, merged):
    segs = [segment(1, jan(1, 8), None if not gaps else jan(gaps[0][0], 9), "Temporary Release" if gaps else "Final Release")]
    for i, (rel, back) in enumerate(gaps):
        if back is None:
            continue
        nxt_rel = jan(gaps[i + 1][0], 9) if i + 1 < len(gaps) else jan(20)
        kind = "Temporary Release" if i + 1 < len(gaps) else "Final Release"
        segs.append(segment(1, jan(back, 10), nxt_rel, kind))
    seg_df = spark.createDataFrame(segs, CUSTODY_SEGMENTS)
    gaps_df = iv.release_gaps(seg_df, AS_OF)
    s = spans(spark, [offense(in_date=jan(1), out_date=jan(10))])
    assert days_of(hd.day_rows(iv.exclude_gaps(s, gaps_df))) == default
    assert days_of(hd.day_rows(iv.exclude_gaps_merged(s, gaps_df))) == merged


def test_release_type_variants_and_null_booking(spark):
    segs = [
        segment(1, jan(1), jan(3), "TEMPORARY RELEASE "),
        segment(1, jan(6), None, "Final Release"),
        segment(None, jan(1), jan(2), "Temporary Release"),
    ]
    got = iv.release_gaps(spark.createDataFrame(segs, CUSTODY_SEGMENTS), AS_OF).collect()
    by_booking = {r.booking_number: r for r in got}
    assert by_booking[1].next_credit_arrived == dt.date(2016, 1, 6)
    assert by_booking[None].next_credit_arrived is None and by_booking[None].previous_credit_released is None


@pytest.mark.parametrize(
    "notes,standard,bare",
    [
        ("PR bond", True, True), ("on PR", True, True), ("on pr.", True, True), ("got P/R today", True, True),
        ("1PR2", True, True), ("PR ", True, True), ("on\nPR", True, True),
        ("PR", False, True), ("P/R", False, True),
        ("APRIL", False, False), ("PRISON", False, False), ("CPR given", False, False), ("P-R", False, False),
        ("", False, False),
    ],
)
def test_recognizance_notes(spark, notes, standard, bare):
    from ledgerline.functions.text import clean_notes

    df = spark.createDataFrame([(notes,)], "n string").select(clean_notes("n").alias("n"))
    row = df.select(mentions_recognizance("n").alias("a"), mentions_recognizance("n", bare_token=True).alias("b")).first()
    assert (bool(row.a), bool(row.b)) == (standard, bare)


def test_null_notes_never_match(spark):
    row = spark.createDataFrame([(None,)], "n string").select(mentions_recognizance("n").alias("a")).first()
    assert row.a is None


DISPOSITION_CASES = [
    ("", {}, set(range(3, 10)), set(range(3, 10))),
    ("", {"offense_date": None}, set(range(2, 10)), set(range(2, 10))),
    ("", {"date_of_dispo": jan(10)}, set(range(3, 11)), set(range(3, 10))),
    ("SEN", {}, {3, 4, 6, 7, 8}, {3, 4, 6, 7, 8}),
    ("SEN", {"sent_prj_cmp_dt": None}, {3, 4, 6, 7, 8, 9}, {3, 4, 6, 7, 8, 9}),
    ("SEN", {"date_of_dispo": None}, set(range(3, 9)), set(range(3, 9))),
    ("DIS", {}, {3, 4}, {3, 4}),
    ("DIS", {"date_of_dispo": None}, set(range(3, 7)), set()),
    (None, {}, {3, 4}, set()),
    ("sen ", {}, {3, 4, 6, 7, 8}, {3, 4, 6, 7, 8}),
]


@pytest.mark.parametrize("disp,change,default,guarded", DISPOSITION_CASES)
def test_disposition_ranges(spark, disp, change, default, guarded):
    base = dict(disposition=disp, billing_start_date=jan(2), billing_end_date=jan(9), offense_date=jan(3),
                date_of_dispo=jan(4), sentence_start_date=jan(6), sent_prj_cmp_dt=jan(8))
    base.update(change)
    s = spans(spark, [offense(in_date=jan(1), out_date=jan(10), **base)])
    got = set(days_of(hd.eligible_days(s, recognizance=False)))
    got_guarded = set(days_of(hd.eligible_days(s, recognizance=False, guard_sentenced=True)))
    assert (got, got_guarded) == (default, guarded)


def test_recognizance_limits_days_to_billing(spark):
    rows = [
        offense(booking=1, in_date=jan(1), out_date=jan(10), offense_notes="out on PR", billing_start_date=jan(4), billing_end_date=jan(6)),
        offense(booking=2, in_date=jan(1), out_date=jan(3), offense_notes="PR bond", billing_start_date=None),
        offense(booking=3, in_date=jan(1), out_date=jan(2), offense_notes=None),
    ]
    got = hd.eligible_days(spans(spark, rows), disposition=False).collect()
    by_booking = Counter(r.booking_number for r in got)
    assert by_booking == {1: 3, 3: 2}


def test_hold_days_casts_and_repeats(spark):
    rows = [offense(in_date=jan(1), out_date=jan(10), disposition="", offense_date=jan(1, 9), billing_end_date=jan(9, 12))]
    segs = [
        segment(1, jan(1), jan(3), "Temporary Release"), segment(1, jan(6), jan(7), "Temporary Release"),
        segment(1, jan(9), jan(20), "Final Release"),
    ]
    out = hd.hold_days(spark.createDataFrame(rows, BOOKING_OFFENSES), spark.createDataFrame(segs, CUSTODY_SEGMENTS), AS_OF)
    got = out.collect()
    assert all(isinstance(r.offense_date, dt.date) and not isinstance(r.offense_date, dt.datetime) for r in got)
    counts = days_of(out)
    # Two gaps: held days appear twice, released days once.
    assert counts[1] == 2 and counts[4] == 1 and counts[8] == 1 and counts[9] == 2 and 10 not in counts


def test_copied_segments_are_each_others_neighbours(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    segs = [
        segment(1, jan(1), jan(3), "Temporary Release"),
        segment(1, jan(1), jan(3), "Temporary Release"),
        segment(1, jan(1), jan(3), "Temporary Release"),
        segment(1, jan(5), jan(6), "Court Appearance"),
        segment(1, jan(5), jan(6), "Court Appearance"),
        segment(1, jan(8), None, "Final Release"),
    ]
    df = spark.createDataFrame(segs, CUSTODY_SEGMENTS)
    got = Counter(tuple(r) for r in iv.with_neighbors(df, AS_OF).collect())
    filled = iv.fill_open_ends(df, ["credit_release_dt"], AS_OF)
    w = Window.partitionBy("booking_number").orderBy("credit_arrive_dt", "credit_release_dt", "release_type")
    plain = filled.select(
        "*", F.lag("credit_release_dt").over(w).alias("p"), F.lead("credit_arrive_dt").over(w).alias("n")
    )
    assert got == Counter(tuple(r) for r in plain.collect())
