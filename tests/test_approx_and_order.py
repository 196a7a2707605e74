"""Approximate counts stay within 5% of the exact ones; roster outputs come in
roster order with consecutive positions."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import attribution as A
from ledgerline.plans import holds as H
from ledgerline.plans import roster as R


def test_approx_daily_population_within_five_percent(spark, small_dir):
    exact = H.daily_population_by_court(spark, small_dir)
    approx = H.approx_daily_population(spark, small_dir).withColumnRenamed("inmates", "estimate")
    joined = exact.join(approx, ["court_code", "booking_day"], "full")
    assert joined.where(F.col("inmates").isNull() | F.col("estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("estimate") - F.col("inmates")) > 0.05 * F.col("inmates")).count() == 0


def test_approx_channel_reach_within_five_percent(spark, small_dir):
    keys = ["website", "source", "medium", "campaign"]
    credits = A.position_attribution(spark, small_dir)
    exact = credits.groupBy(*keys).agg(F.count_distinct(F.struct("ga_date", "transaction_id")).alias("exact"))
    joined = exact.join(A.approx_channel_reach(spark, small_dir), keys, "full")
    assert joined.where(F.col("exact").isNull() | F.col("reach").isNull()).count() == 0
    assert joined.where(F.abs(F.col("reach") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def _key(r):
    norm = [None if v is None else v.rstrip(" ").upper() for v in (r.last_nm, r.first_nm, r.mid_nm)]
    return tuple((v is not None, v or "") for v in norm) + ((r.inmate_number is not None, r.inmate_number or 0),)


def test_exclusive_roster_comes_in_roster_order(spark, small_dir):
    rows = R.exclusive_roster(spark, small_dir).collect()
    assert rows and [_key(r) for r in rows] == sorted(_key(r) for r in rows)


def test_sort_roster_positions(spark, odd_dir):
    rows = sorted(R.sort_roster(spark, odd_dir).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [_key(r) for r in rows] == sorted(_key(r) for r in rows)
    total = spark.read.parquet(f"{odd_dir}/inmate_offenses.parquet").count()
    assert len(rows) == total


def test_roster_by_request_matches_single_roster(spark, small_dir):
    requests = spark.read.parquet(f"{small_dir}/report_requests.parquet").collect()
    one = next(r for r in requests if r.courts and r.locations)
    by_request = R.roster_by_request(spark, small_dir).where(F.col("request_id") == one.request_id).drop("request_id")
    single = R.exclusive_roster(spark, small_dir, courts=one.courts, locations=one.locations)
    assert sorted(map(tuple, by_request.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
