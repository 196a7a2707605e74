"""Position-based attribution on small hand-built paths."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators.attribution import position_attribution
from ledgerline.schemas import CONVERSION_PATHS
from ledgerline.sources.pages import flatten_paths, page_rows
from ledgerline.schemas import MCF_PAGES

# The paths, sites and transaction ids in this file are made up for the tests.

DAY = dt.date(2025, 3, 1)
A, B, C, E = ("a", "x", "1"), ("b", "y", "2"), ("c", "z", "3"), ("e", "w", "5")
D = ("(direct)", "(none)", "(unavailable)")


def path_row(tid, touches, day=DAY, seq=1, site="shop.example"):
    cols = [" > ".join(t[i] for t in touches) for i in range(3)]
    return (*cols, tid, site, day, seq)


def credits(spark, rows, **kw):
    df = spark.createDataFrame(rows, CONVERSION_PATHS)
    out = position_attribution(df, **kw).collect()
    return {(r.transaction_id, r.ga_date, r.source, r.medium, r.campaign): r.revenue_proportion for r in out}


def shares(result, tid, day=DAY):
    return {(k[2], k[3], k[4]): v for k, v in result.items() if k[0] == tid and k[1] == day}


CASES = [
    ("one", [A], {A: "1"}),
    ("two", [A, B], {A: "0.42857", B: "0.57143"}),
    ("same twice", [A, A], {A: "1"}),
    ("three", [A, B, C], {A: "0.3", B: "0.3", C: "0.4"}),
    ("first is last", [A, B, C, A], {A: "0.7", B: "0.15", C: "0.15"}),
    ("repeated middle", [A, B, B, C, E], {A: "0.3", B: "0.2", C: "0.1", E: "0.4"}),
    ("direct removed", [D, A, D, B], {A: "0.42857", B: "0.57143"}),
    ("only direct", [D, D, D], {D: "1"}),
    ("tie rounds down", [A, B] + [C] * 31 + [E], {A: "0.3", B: "0.00937", C: "0.29062", E: "0.4"}),
    ("last touch tie rounds up", [A] + [B] * 3 + [C] * 29 + [B], {A: "0.3", B: "0.42813", C: "0.27187"}),
]


@pytest.mark.parametrize("tid,touches,expected", CASES, ids=[c[0] for c in CASES])
def test_position_shares(spark, tid, touches, expected):
    got = shares(credits(spark, [path_row(tid, touches)]), tid)
    assert got == {k: Decimal(v).quantize(Decimal("0.00001")) for k, v in expected.items()}


def test_first_report_per_site_day(spark):
    rows = [path_row("T", [A], seq=1), path_row("T", [B], seq=2), path_row("T", [B], day=dt.date(2025, 3, 2), seq=1)]
    got = credits(spark, rows)
    assert shares(got, "T") == {A: Decimal("1.00000")}
    assert shares(got, "T", dt.date(2025, 3, 2)) == {B: Decimal("1.00000")}


def test_touches_cut_to_shortest_list(spark):
    row = ("a > b > c", "x > y", "1 > 2 > 3", "T", "s", DAY, 1)
    assert shares(credits(spark, [row]), "T") == {("a", "x", "1"): Decimal("0.42857"), ("b", "y", "2"): Decimal("0.57143")}


def test_slash_inside_a_value_shifts_parts(spark):
    row = ("a.com/blog", "referral", "x", "T", "s", DAY, 1)
    assert shares(credits(spark, [row]), "T") == {("a.com", "blog", "referral"): Decimal("1.00000")}
    assert shares(credits(spark, [row], strip_slashes_in_paths=True), "T") == {("a.comblog", "referral", "x"): Decimal("1.00000")}


def test_empty_lists_and_unset_ids(spark):
    rows = [("", "", "", "T", "s", DAY, 1), path_row("(not set)", [A], seq=2), ("/", "/", "/", "/", "s", DAY, 3)]
    got = credits(spark, rows)
    assert shares(got, "T") == {("", "", ""): Decimal("1.00000")}
    assert not shares(got, "(not set)")
    assert shares(got, "") == {("", "", ""): Decimal("1.00000")}


def test_null_transaction_is_its_own_group(spark):
    rows = [path_row(None, [A], seq=5), path_row(None, [B], seq=3)]
    assert shares(credits(spark, rows), None) == {B: Decimal("1.00000")}


def test_shares_sum_to_one_within_rounding(spark):
    touches = [A, B, C, E, B, C, A, E, C, B, A]
    got = shares(credits(spark, [path_row("T", touches)]), "T")
    assert abs(sum(got.values()) - 1) <= Decimal("0.000005") * len(got)


def _page(view, day, page, rows):
    cells = []
    for s, m, c, tid in rows:
        cells.append([
            {"conversionPathValue": [{"nodeValue": v} for v in s], "primitiveValue": None},
            {"conversionPathValue": [{"nodeValue": v} for v in m], "primitiveValue": None},
            {"conversionPathValue": [{"nodeValue": v} for v in c], "primitiveValue": None},
            {"conversionPathValue": None, "primitiveValue": tid},
            {"conversionPathValue": None, "primitiveValue": "9.5"},
        ])
    return (None, len(rows), cells, view, day, page, dt.datetime(2025, 3, 2, 4, 0))


def test_pages_flatten_in_page_order(spark):
    # Page 1 saved twice and listed before page 0; page 0 has a trailing empty
    # source node and a medium node containing ' > '.
    p0 = _page("7", DAY, 0, [(["a", ""], ["x > y"], ["1", "2"], "T1"), ([], [], [], "T2")])
    p1 = _page("7", DAY, 1, [(["b"], ["y"], ["2"], "T3")])
    empty = (None, 0, None, "7", dt.date(2025, 3, 2), 0, dt.datetime(2025, 3, 3))
    pages = spark.createDataFrame([p1, p0, p1, empty], MCF_PAGES)
    flat = {r.row_seq: r for r in flatten_paths(page_rows(pages)).collect()}
    assert sorted(flat) == [1, 2, 3]
    assert (flat[1].source_path, flat[1].medium_path, flat[1].campaign_path) == ("a", "x > y", "1 > 2")
    assert (flat[2].source_path, flat[2].transaction_id) == ("", "T2")
    assert flat[3].transaction_id == "T3"
