"""Recurring journeys, court agreements and the offense history on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from ledgerline.operators.history import record_extract
from ledgerline.operators.roster import movable_inmates
from ledgerline.operators.sequences import recurring_journeys

DAYS = [dt.datetime(2026, 1, day, 12) for day in (1, 2, 3)]


@pytest.mark.parametrize("seed", [1, 2])
def test_recurring_journeys_of_every_length(spark, seed):
    """Long common stretches, repeated channels and a site with too few sales, against counting every stretch."""
    draw = random.Random(seed)
    common = [draw.choice("abc") for _ in range(11)]
    paths = [("shop", common[draw.randrange(3) :] + draw.choices("abcd", k=draw.randrange(4))) for _ in range(30)]
    paths += [("shop", ["a"] * draw.randrange(1, 10)) for _ in range(12)] + [("kiosk", ["a", "b"])] * 4
    want: Counter = Counter()
    for site, path in paths:
        want.update({(site, tuple(path[i:j])) for i in range(len(path)) for j in range(i + 1, len(path) + 1)})
    for percent in (1, 20):
        sales = Counter(site for site, _ in paths)
        enough = {(*key, n) for key, n in want.items() if n >= 5 and 100 * n >= percent * sales[key[0]]}
        found = recurring_journeys(spark.createDataFrame(paths, "website string, touches array<string>"), percent=percent).collect()
        assert len(found) == len(enough)
        assert {(row.website, tuple(row.journey), row.transactions) for row in found} == enough
        assert max(len(journey) for _, journey, _ in enough) > 8


def test_no_paths_no_journeys(spark):
    assert recurring_journeys(spark.createDataFrame([], "website string, touches array<string>")).isEmpty()


def test_movable_inmates_counts_contained_sets(spark):
    draw = random.Random(3)
    sets = {tuple(sorted(draw.sample("ABCDEF", draw.randrange(1, 5)))): draw.randrange(1, 9) for _ in range(40)}
    found = movable_inmates(spark.createDataFrame([(list(k), n) for k, n in sets.items()], "courts array<string>, inmates long")).collect()
    want = {(k, n, sum(m for other, m in sets.items() if set(other) <= set(k))) for k, n in sets.items()}
    assert len(found) == len(want) and {(tuple(r.courts), r.exact_inmates, r.movable_inmates) for r in found} == want


def test_history_closes_and_reopens_rows(spark, tmp_path):
    path = str(tmp_path / "history")
    extracts = [[(1, "a"), (1, "a"), (None, None), (2, "b")], [(1, "A"), (None, None)], [(1, "a"), (None, None)]]
    for rows, day in zip(extracts, DAYS):
        for _ in range(2):  # the second time changes nothing
            record_extract(spark.createDataFrame(rows, "inmate long, offense string"), path, day)
    first, second, third = DAYS
    found = [tuple(row) for row in spark.read.parquet(path).collect()]
    want = {(1, "a", first, second), (None, None, first, None), (2, "b", first, second), (1, "A", second, third), (1, "a", third, None)}
    assert len(found) == len(want) and set(found) == want
