"""Roster rules and parameter lists on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.functions.text import split_list
from ledgerline.operators import roster as ro
from ledgerline.operators.ordering import with_positions
from ledgerline.operators.tokens import request_tokens, split_to_rows
from ledgerline.schemas import INMATE_OFFENSES, REPORT_REQUESTS

# The inmate rows in this file are made up for the tests.

AS_OF = dt.datetime(2016, 2, 10, 12, 0)
ACTIVE = ("Sentenced", dt.datetime(2016, 6, 1))
SERVED = ("Sentenced", dt.datetime(2016, 1, 1))


def row(inmate, court, disp, done, place="MAIN", last="DOE"):
    values = dict(inmate_number=inmate, last_nm=last, first_nm="J", mid_nm=None, bdate=dt.date(1990, 1, 1), gender="F",
                  location="CELL-1", category1=place, offense=f"OFF-{court}", court=court, disposition=disp,
                  date_of_dispo=None, scheduled_cmp_dt=done)
    return tuple(values[f.name] for f in INMATE_OFFENSES.fields)


CASES = [
    ([row(1, "A", *ACTIVE)], 1),
    ([row(1, "A", *SERVED)], 0),
    ([row(1, "A", "Sentenced", dt.datetime(2016, 2, 10))], 0),
    ([row(1, "A", *ACTIVE), row(1, "X", *ACTIVE)], 0),
    ([row(1, "A", *ACTIVE), row(1, "X", "", None)], 0),
    ([row(1, "A", *ACTIVE), row(1, "X", None, None)], 0),
    ([row(1, "A", *ACTIVE), row(1, "B", "", None)], 2),
    ([row(1, "A", *ACTIVE), row(1, "X", *SERVED), row(1, "X", "Dismissed", None)], 3),
    ([row(1, "A", *ACTIVE), row(1, "X", "Sentenced", None)], 2),
    ([row(1, "A", *ACTIVE), row(1, None, "", None)], 2),
    ([row(1, "A", *ACTIVE, place="WORK")], 0),
    ([row(1, "A", *ACTIVE), row(1, "X", *ACTIVE, place="WORK")], 0),
    ([row(1, "a ", "SENTENCED ", dt.datetime(2016, 6, 1), place="main ")], 1),
    ([row(None, "A", *ACTIVE)], 0),
]


@pytest.mark.parametrize("rows,expected", CASES)
def test_exclusive_roster(spark, rows, expected):
    df = spark.createDataFrame(rows, INMATE_OFFENSES)
    assert ro.exclusive_roster(df, ["A", "B"], ["MAIN"], AS_OF).count() == expected


@pytest.mark.parametrize("rows,expected", CASES)
def test_request_form_agrees(spark, rows, expected):
    df = spark.createDataFrame(rows, INMATE_OFFENSES)
    requests = spark.createDataFrame([(7, "A,B", "MAIN", dt.date(2016, 1, 1), dt.date(2016, 1, 2), AS_OF)], REPORT_REQUESTS)
    got = ro.roster_for_requests(df, request_tokens(requests, "courts"), request_tokens(requests, "locations"), AS_OF)
    assert got.count() == expected


def test_roster_order(spark):
    rows = [row(3, "A", *ACTIVE, last="smith "), row(1, "A", *ACTIVE, last="SMITH"), row(2, "A", *ACTIVE, last=None),
            row(4, "A", *ACTIVE, last="ADAMS")]
    out = ro.exclusive_roster(spark.createDataFrame(rows, INMATE_OFFENSES), ["A"], ["MAIN"], AS_OF).collect()
    assert [r.inmate_number for r in out] == [2, 4, 1, 3]


def test_positions_follow_the_order(spark):
    rows = [row(i, "A", *ACTIVE, last=f"N{(i * 7919) % 1000:04d}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, INMATE_OFFENSES).repartition(5)
    out = with_positions(df, ro.roster_order()).collect()
    ordered = sorted(out, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(rows) + 1))
    assert [r.last_nm for r in ordered] == sorted(r.last_nm for r in out)


@pytest.mark.parametrize(
    "text,tokens",
    [("a,b", ["a", "b"]), ("a,,b,", ["a", "", "b", ""]), (" a, b ", [" a", " b"]), ("", [""]), (None, [None])],
)
def test_split_to_rows(spark, text, tokens):
    df = spark.createDataFrame([(1, text)], "k int, s string")
    got = [(r.id, r.data) for r in split_to_rows(df, "s", ",", ("k",)).orderBy("id").collect()]
    assert got == list(enumerate(tokens, start=1))
    assert split_list(text) == tokens
