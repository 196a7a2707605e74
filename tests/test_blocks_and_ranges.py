"""Blocks of days, shared days and balanced ranges against plain counts on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.blocks import block_days, day_blocks, month_days, shared_days


def made_up_stays(count: int) -> list[tuple]:
    pick = random.Random(3)
    rows = []
    for _ in range(count):
        lo = dt.date(2023, 12, 1) + dt.timedelta(pick.randrange(200))
        rows.append((pick.randrange(6), pick.choice("ABC"), lo, lo + dt.timedelta(pick.choice([0, 1, 5, 31, 90]))))
    return rows + rows[:5]


def days_of(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(i) for i in range((hi - lo).days + 1)]


def test_days_are_shared_among_courts(spark):
    rows = made_up_stays(40)
    courts = defaultdict(set)
    for inmate, court, lo, hi in rows:
        for day in days_of(lo, hi):
            courts[inmate, day].add(court)
    want = Counter((inmate, day.replace(day=1), court, len(held)) for (inmate, day), held in courts.items() for court in held)
    stays = spark.createDataFrame(rows, "inmate int, court string, lo date, hi date")
    shared = shared_days(month_days(stays, ["inmate", "court"]), ["inmate", "month"], "court").groupBy("inmate", "month", "court", "sharers").agg(F.sum("n_days").alias("n"))
    assert {tuple(row)[:4]: row.n for row in shared.collect()} == want


def test_blocks_cover_each_day_once(spark):
    rows = [(i, lo, hi) for i, (_, _, lo, hi) in enumerate(made_up_stays(60))] + [(100, dt.date(1969, 12, 25), dt.date(1970, 1, 9)), (101, dt.date(2024, 2, 2), dt.date(2024, 2, 1))]
    blocks = spark.createDataFrame(rows, "id int, lo date, hi date").select("id", F.inline(day_blocks("lo", "hi")))
    got = defaultdict(list)
    for row in blocks.select("id", "length", block_days("length", "number").alias("days")).collect():
        got[row.id] += row.days
    assert {i: sorted(days) for i, days in got.items()} == {i: days_of(lo, hi) for i, lo, hi in rows if lo <= hi}
    assert blocks.groupBy("id", "length").count().agg(F.max("count")).first()[0] <= 2
