"""Raw responses, money per channel, corrections and attribution models on small cases made up here."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from ledgerline.operators.differences import row_changes
from ledgerline.operators.journeys import removal_effects
from ledgerline.plans.revenue import attribution_from_responses, channel_revenue, credit_corrections, report_range, reports_with_late_ones, sorted_responses
from ledgerline.schemas import MCF_PAGES, VIEW_LIST
from ledgerline.session import new_table_path

DAY, SITE = dt.date(2025, 3, 31), "shop.example;7"
NOON = dt.datetime(2025, 4, 1, 12)


def conversion(channels: str, transaction: str | None, value: str | None) -> list[dict]:
    """One report row; every channel is a letter, as source, medium and campaign."""
    path = {"conversionPathValue": [{"nodeValue": x} for x in channels]}
    return [path, path, path, {"primitiveValue": transaction}, {"primitiveValue": value}]


def write_tables(spark, pages: list[tuple], lines: list[str]) -> str:
    """A data folder with ``pages`` of (day, page, fetched at, rows)."""
    folder = new_table_path(spark, "made_up")
    rows = [{"nextLink": None, "totalResults": 1, "rows": found, "view_id": "7", "ga_date": day, "page": page, "fetched_at": at} for day, page, at, found in pages]
    spark.createDataFrame(rows, MCF_PAGES).write.parquet(f"{folder}/mcf_pages.parquet")
    spark.createDataFrame([(line,) for line in lines], VIEW_LIST).write.parquet(f"{folder}/view_list.parquet")
    return folder


def test_revenue_goes_with_the_kept_report(spark):
    first = [conversion("a", "t1", "10.00"), conversion("b", "t1", "99.00"), conversion("ab", "t2", "7.00"), conversion("c", "t3", "no number"), conversion("c", None, None)]
    later = [conversion("b", "t2", "50.00"), conversion("d", "(not set)", "5.00"), conversion("a", "t4", "0.01")]
    folder = write_tables(spark, [(DAY, 0, NOON, first), (DAY, 1, NOON, later), (DAY, 1, NOON, later), (DAY + dt.timedelta(1), 0, NOON, first[:1])], [SITE, SITE, ""])
    got = {(row.month.month, row.source): row.revenue for row in channel_revenue(spark, folder).collect()}
    assert got == {(3, "a"): Decimal("13.00999"), (3, "b"): Decimal("4.00001"), (3, "c"): 0, (4, "a"): 10}


def test_a_late_first_page_withdraws_credits(spark):
    early, late = [conversion("b", "t1", "1")], [conversion("a", "t1", "1"), conversion("c", "t2", "1")]
    on_time, next_day = NOON, NOON + dt.timedelta(seconds=1)
    folder = write_tables(spark, [(DAY, 1, on_time, early), (DAY, 0, next_day, late), (DAY - dt.timedelta(1), 0, on_time - dt.timedelta(1), early)], [SITE])
    got = Counter((row.change, row.ga_date, row.transaction_id, row.source) for row in credit_corrections(spark, folder).collect())
    assert got == Counter([("remove", DAY, "t1", "b"), ("add", DAY, "t1", "a"), ("add", DAY, "t2", "c")])


def test_changes_turn_one_table_into_the_other(spark):
    pick = random.Random(1)
    present, wanted = ([(pick.choice("ab"), pick.choice([None, 1, 2])) for _ in range(40)] for _ in range(2))
    tables = [spark.createDataFrame(rows, "a string, b int") for rows in (present, wanted)]
    found = [tuple(row) for row in row_changes(*tables).collect()]
    removed, added = (Counter(row[1:] for row in found if row[0] == change) for change in ("remove", "add"))
    assert not removed & added and Counter(present) - removed + added == Counter(wanted) and removed <= Counter(present)
    assert row_changes(tables[0], tables[0]).isEmpty()


def save_response(root: Path, day: dt.date, page: int, *texts: str) -> None:
    folder = root / "view_id=007" / f"ga_date={day}" / f"page={page}"
    folder.mkdir(parents=True)
    (folder / "response.json").write_text("\n".join(texts) + "\n", encoding="utf-8")


def test_responses_are_sorted_by_content(spark, tmp_path):
    good = json.dumps({"totalResults": 2, "rows": [conversion("a", "é /", "1"), conversion("b", "2", "2")]}, ensure_ascii=False)
    cases = [
        ([good], ("usable", 2)), ([good, good], ("usable", 2)), ([good[:40]], ("broken", None)), ([good + "x"], ("broken", None)), (["[1]"], ("broken", None)), ([" "], ("broken", None)),
        (['{"error": {"code": 403}}'], ("refused", None)), (["{}"], ("refused", None)), (['{"totalResults": 0}'], ("empty", 0)), (['{"totalResults": 0, "rows": []}'], ("empty", 0)), ([good[:9], good], ("usable", 2)),
    ]
    for page, (texts, _) in enumerate(cases):
        save_response(tmp_path, DAY, page, *texts)
    rejects = new_table_path(spark, "rejects")
    got = {row.page: (row.status, row.conversions) for row in sorted_responses(spark, str(tmp_path), rejects).collect()}
    assert got == {page: want for page, (_, want) in enumerate(cases)}
    assert {row.page: row.text for row in spark.read.parquet(rejects).collect()} == {2: good[:40], 3: good + "x", 4: "[1]", 5: " ", 6: cases[6][0][0], 7: "{}", 10: good[:9]}


def test_job_on_files_covers_yesterday(spark, tmp_path):
    for day in (DAY, DAY - dt.timedelta(1)):
        save_response(tmp_path / "responses", day, 0, json.dumps({"totalResults": 1, "rows": [conversion("a", str(day), "1")]}))
    save_response(tmp_path / "responses", DAY, 1, '{"totalRes')
    (tmp_path / "sites.txt").write_text("shop.example;007\n\nother.example;8\n")
    target = new_table_path(spark, "credits")
    run = lambda **options: [row.transaction_id for row in attribution_from_responses(spark, str(tmp_path / "sites.txt"), str(tmp_path / "responses"), target, **options).collect()]
    assert run(now=NOON) == [str(DAY)]
    assert run(now=dt.datetime(2025, 5, 1)) == []
    assert len(run(start=DAY - dt.timedelta(9), end=DAY)) == 2
    assert spark.read.parquet(target).count() == 3
    today = dt.date.today()
    assert report_range(None, None)[0] in (today - dt.timedelta(1), today - dt.timedelta(2)) and report_range(DAY, None) == (DAY, DAY)


def direct_solution(paths: list[list[str]]) -> dict[str, float]:
    """Each channel's chance of a visit: the chain is solved once without every channel."""
    moves = Counter(move for path in paths for move in zip(["start", *path], [*path, "end"]))
    states = sorted({a for a, _ in moves})
    leaving = {a: sum(n for (b, _), n in moves.items() if a == b) for a in states}
    chain = np.array([[moves[a, b] / leaving[a] for b in states] for a in states])
    effects = {}
    for channel in {x for path in paths for x in path}:
        rest = [i for i, state in enumerate(states) if state != channel]
        reach = np.linalg.solve(np.eye(len(rest)) - chain[np.ix_(rest, rest)], chain[rest, states.index(channel)])
        effects[channel] = reach[[states[i] for i in rest].index("start")]
    return effects


def test_removal_effects_match_a_direct_solution(spark):
    pick = random.Random(2)
    sites = {"many": [[f"c{int(pick.triangular(0, 300, 0))}" for _ in range(pick.choice([1, 2, 5, 40]))] for _ in range(400)], "one": [["a"], ["a", "a"]], "slow": [["a", "b"] * 100, ["b"]]}
    rows = [(site, path) for site, paths in sites.items() for path in paths]
    found = defaultdict(dict)
    for row in removal_effects(spark.createDataFrame(rows, "website string, touches array<string>")).collect():
        found[row.website][row.channel] = row
    for site, paths in sites.items():
        want = direct_solution(paths)
        assert {channel: row.removal_effect for channel, row in found[site].items()} == pytest.approx(want, rel=1e-6)
        assert {channel: row.credited for channel, row in found[site].items()} == pytest.approx({c: len(paths) * x / sum(want.values()) for c, x in want.items()}, rel=1e-6)


def test_only_reports_of_late_transactions_are_computed_again(spark):
    reports = [("on time", 1, False), ("both", 2, False), ("both", 3, True), ("late", 4, True), (None, 5, False), (None, 6, True), ("(not set)", 7, True)]
    rows = spark.createDataFrame([("7", DAY, *report) for report in reports], "view_id string, ga_date date, transaction_id string, row_seq long, late boolean")
    assert sorted(row.row_seq for row in reports_with_late_ones(rows).collect()) == [2, 3, 4, 5, 6]
