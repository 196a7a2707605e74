"""Tables survive failed, repeated and late work; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.holds import hold_days as hold_rows
from ledgerline.plans import attribution, holds, resume, roster
from ledgerline.schemas import BOOKING_OFFENSES, CUSTODY_SEGMENTS, MCF_PAGES
from ledgerline.session import new_table_path
from ledgerline.sources import sinks
from ledgerline.streaming.attribution import CreditRefresher


def stay(spark, booking: int, start: dt.datetime, end: dt.datetime, disposition: str = ""):
    """One pending offense held from ``start`` to ``end``."""
    row = dict.fromkeys(f.name for f in BOOKING_OFFENSES.fields)
    row |= {
        "inmate_number": booking, "last_nm": "A", "first_nm": "B", "booking_number": booking, "in_date": start, "out_date": end,
        "offense_number": 1, "offense_date": start, "court_code": "SUPR", "disposition": disposition, "offense_notes": "",
    }
    return spark.createDataFrame([tuple(row.values())], BOOKING_OFFENSES)


def page(day: dt.date, number: int, transactions: list[str], total: int):
    path = lambda value: {"conversionPathValue": [{"nodeValue": value}], "primitiveValue": None}
    cell = lambda value: {"conversionPathValue": None, "primitiveValue": value}
    rows = [[path("s"), path("m"), path("c"), cell(t), cell("1.00")] for t in transactions]
    values = {"nextLink": None, "totalResults": total, "rows": rows, "view_id": "v1", "ga_date": day, "page": number, "fetched_at": dt.datetime(2025, 1, 9)}
    return tuple(values[f.name] for f in MCF_PAGES.fields)


def test_failed_refresh_keeps_the_table(spark):
    path = new_table_path(spark, "table")
    sinks.write_snapshot(spark.range(5), path)
    with pytest.raises(Exception):
        sinks.write_snapshot(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    sinks.write_snapshot(spark.read.parquet(path).where("id < 3"), path)
    assert spark.read.parquet(path).count() == 3


def test_merge_drops_rows_of_a_booking_left_without_any(spark):
    path, nothing = new_table_path(spark, "holds"), spark.createDataFrame([], CUSTODY_SEGMENTS)
    held = stay(spark, 7, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 5))
    gone = held.withColumn("in_date", F.lit(None).cast("timestamp"))
    holds.build_hold_day_table(spark, path, held.limit(0), nothing)
    assert holds.merge_hold_days(spark, path, held, nothing).count() == 5
    assert holds.merge_hold_days(spark, path, gone, nothing).count() == 0
    assert holds.merge_hold_days(spark, path, held, nothing).count() == 5


def test_merge_cut_off_between_delete_and_rename_loses_nothing(spark, monkeypatch):
    path, nothing = new_table_path(spark, "holds"), spark.createDataFrame([], CUSTODY_SEGMENTS)
    old, new = (stay(spark, n, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2 + n)) for n in (7, 8))
    holds.build_hold_day_table(spark, path, old, nothing, buckets=1)

    def cut_off(df, table, partition_by):
        sinks.clear_partitions(df, table, "bucket", [0])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "replace_partitions", cut_off)
        holds.merge_hold_days(spark, path, new, nothing, buckets=1)
    assert spark.read.schema("booking_number long").parquet(path).count() == 0
    assert sinks.finish_switches(spark, path) == 1 and sinks.finish_switches(spark, path) == 0
    held = lambda rows: sorted((row.booking_number, row["count"]) for row in rows.groupBy("booking_number").count().collect())
    assert held(spark.read.parquet(path)) == [(7, 9), (8, 10)] == held(holds.merge_hold_days(spark, path, new, nothing, buckets=1))


def test_open_stays_last_until_now_by_default(spark):
    since = dt.datetime.now() - dt.timedelta(days=3)
    held = hold_rows(stay(spark, 7, since, None), spark.createDataFrame([], CUSTODY_SEGMENTS))
    assert held.count() in (4, 5)  # 5 if midnight passes on the way


def test_long_stays_are_cut_only_by_default(spark, tmp_path):
    stay(spark, 7, dt.datetime(1990, 1, 1), dt.datetime(2025, 3, 5)).write.parquet(str(tmp_path / "booking_offenses.parquet"))
    spark.createDataFrame([], CUSTODY_SEGMENTS).write.parquet(str(tmp_path / "custody_segments.parquet"))
    assert holds.hold_days(spark, str(tmp_path)).count() == 10_000
    assert holds.hold_days(spark, str(tmp_path), max_days=None).count() == (dt.date(2025, 3, 5) - dt.date(1990, 1, 1)).days + 1
    row = holds.hold_days_by_booking_range(spark, str(tmp_path), dt.date(2017, 5, 17), dt.date(2025, 12, 31)).first()
    assert tuple(row) == (7, 2, dt.date(2017, 5, 17), dt.date(2017, 5, 18))


def test_late_page_is_credited_once(spark, tmp_path):
    spark.createDataFrame([("shop;v1",)], "line string").write.parquet(str(tmp_path / "view_list.parquet"))
    pages, day = str(tmp_path / "mcf_pages.parquet"), dt.date(2025, 1, 2)
    spark.createDataFrame([page(day, 0, ["t1"], 2)], MCF_PAGES).write.parquet(pages)
    target, ledger = str(tmp_path / "credits"), str(tmp_path / "ledger")
    credited = lambda: sorted(r.transaction_id for r in resume.attribution_etl_resume(spark, str(tmp_path), target, ledger, day, dt.date(2025, 1, 3)).collect())
    assert credited() == ["t1"]
    late = [page(day, 1, ["t2"], 2), page(dt.date(2025, 1, 3), 0, ["t3"], 1)]
    spark.createDataFrame(late, MCF_PAGES).write.mode("append").parquet(pages)
    assert credited() == ["t1", "t2", "t3"] == credited()
    assert resume.run_resumable(spark, str(tmp_path), target, ledger, day, dt.date(2025, 1, 3)) == 0


def test_stream_survives_a_first_batch_of_empty_pages(spark, tmp_path):
    sites = spark.createDataFrame([("shop", "v1")], "website string, view_id string")
    step = CreditRefresher(sites, *(str(tmp_path / name) for name in ("store", "credits", "daily")), None, None)
    day = dt.date(2025, 1, 2)
    step(spark.createDataFrame([page(day, 0, [], 0)], MCF_PAGES), 0)
    step(spark.createDataFrame([page(day, 1, ["t1"], 1)], MCF_PAGES), 1)
    assert spark.read.parquet(str(tmp_path / "credits")).count() == 1


def test_weekly_change_to_and_from_zero(spark):
    day = lambda n: dt.date(2025, 1, n)
    rows = [(day(n), "w", "s", "m", "c", decimal.Decimal("1.00000")) for n in (7, 8, 21)]
    credits = spark.createDataFrame(rows, "ga_date date, website string, source string, medium string, campaign string, revenue_proportion decimal(10,5)")
    got = attribution.weekly_channel_credits_of(credits, F.lit(day(1)), F.lit(day(26))).orderBy("week").collect()
    assert [(r.week.day, int(r.credited), r.credit_rows, int(r.previous), int(r.change)) for r in got] == [(6, 2, 2, 0, 2), (13, 0, 0, 2, -2), (20, 1, 1, 0, 1)]
    first = attribution.weekly_channel_credits_of(credits, F.lit(day(6)), F.lit(day(26))).orderBy("week").first()
    assert first.previous is None and first.change is None


def test_transfer_days(spark, tmp_path):
    stay(spark, 7, dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3)).write.parquet(str(tmp_path / "booking_offenses.parquet"))
    at = lambda n: dt.datetime(2025, 3, n, 23)
    rows = [(7, at(1), at(3), "TRANSFER "), (7, at(2), at(4), "Transfer"), (8, None, at(4), "Transfer"), (9, at(1), at(2), "Final Release"), (None, at(1), at(2), "Transfer")]
    names = ["booking_number", "credit_arrive_dt", "credit_release_dt", "release_type"]
    table = spark.createDataFrame(rows, "booking_number long, credit_arrive_dt timestamp, credit_release_dt timestamp, release_type string")
    table.select(*names).write.parquet(str(tmp_path / "custody_segments.parquet"))
    assert sorted(map(tuple, holds.transfer_days_per_booking(spark, str(tmp_path)).collect())) == [(7, 4, 2), (8, 0, 0)]


def test_roster_changes_mirror(spark, small_dir):
    changes = {row.inmate_number: row.change for row in roster.roster_changes(spark, small_dir).collect()}
    on = lambda rows: {row.inmate_number for row in rows.select("inmate_number").collect()}
    earlier = on(roster.exclusive_roster(spark, small_dir))
    assert {"left", "entered"} == set(changes.values())
    assert all((number in earlier) == (change == "left") for number, change in changes.items())
