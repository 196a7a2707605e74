"""Court reports on a few custody rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import holds as H
from ledgerline.schemas import BOOKING_OFFENSES, CUSTODY_SEGMENTS

# The custody rows in this file are made up for the tests.


def jan(day: int) -> dt.datetime:
    return dt.datetime(2025, 1, day, 9)


def offense(inmate, booking, court, first, last, number=1):
    row = {f.name: None for f in BOOKING_OFFENSES.fields}
    row.update(inmate_number=inmate, booking_number=booking, offense_number=number, court_code=court, in_date=jan(first), out_date=jan(last))
    row.update(offense_date=jan(1), date_of_dispo=jan(31))
    return tuple(row.values())


@pytest.fixture(scope="module")
def custody(spark, tmp_path_factory) -> str:
    """Inmate 1 is held from 1 to 5 and from 4 to 8 January, an unnumbered one on 20 and 21."""
    folder = tmp_path_factory.mktemp("custody")
    offenses = [offense(1, 10, "SUPR", 1, 5), offense(1, 10, "supr ", 4, 8, number=2), offense(None, 11, "SUPR", 20, 21)]
    segments = [(10, jan(4), jan(6), "Transfer"), (10, jan(6), jan(10), "transfer "), (12, jan(1), jan(2), "Transfer"), (None, jan(1), jan(2), "Transfer")]
    spark.createDataFrame(offenses, BOOKING_OFFENSES).write.parquet(f"{folder}/booking_offenses.parquet")
    spark.createDataFrame(segments, CUSTODY_SEGMENTS).write.parquet(f"{folder}/custody_segments.parquet")
    return str(folder)


def rows(df) -> set[tuple]:
    found = [tuple(row) for row in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def day(number: int) -> dt.date:
    return jan(number).date()


def test_counts_per_court(spark, custody):
    assert rows(H.count_holds(spark, custody)) == {("SUPR", 12, 8, 1)}
    assert rows(H.hold_count_report(spark, custody, "supr,NONE", day(3), day(6))) == {("supr", 6, 4, 1), ("NONE", 0, 0, 0)}


def test_population(spark, custody):
    daily = {("SUPR", day(n), 1) for n in range(1, 9)} | {("SUPR", day(20), 0), ("SUPR", day(21), 0)}
    assert rows(H.daily_population_by_court(spark, custody)) == daily
    assert rows(H.average_daily_population(spark, custody)) == {("SUPR", day(1), 8 / 31, 1)}
    assert rows(H.peak_population_day(spark, custody)) == {("SUPR", day(1), 1)}


def test_days_per_inmate_and_booking(spark, custody):
    assert rows(H.hold_days_per_inmate(spark, custody)) == {(1, "SUPR", 8, day(1), day(8)), (None, "SUPR", 2, day(20), day(21))}
    assert rows(H.hold_days_by_booking_range(spark, custody, day(3), day(20))) == {(10, 6, day(3), day(8)), (11, 1, day(20), day(20))}


def test_transfer_days(spark, custody):
    assert rows(H.transfer_days_per_booking(spark, custody)) == {(10, 7, 5), (12, 2, 0)}
