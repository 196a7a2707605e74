"""The physical plans stay on the JVM and distribute their work: no Python
UDFs, no nested-loop or cartesian joins, no single-partition exchanges."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerline.plans import attribution as A
from ledgerline.plans import holds as H
from ledgerline.plans import roster as R
from ledgerline.plans.resume import run_resumable
from ledgerline.plans.revenue import channel_revenue
from ledgerline.session import new_table_path
from ledgerline.sources import sinks

PLANS = {
    "position_attribution": A.position_attribution,
    "channel_credit_totals": A.channel_credit_totals,
    "flatten_paths": A.flatten_paths,
    "hold_day_rows": H.hold_day_rows,
    "count_holds": H.count_holds,
    "daily_population_by_court": H.daily_population_by_court,
    "hold_counts_by_request": H.hold_counts_by_request,
    "booking_custody_days": H.booking_custody_days,
    "released_days_per_booking": H.released_days_per_booking,
    "exclusive_roster": R.exclusive_roster,
    "roster_by_request": R.roster_by_request,
    "blocked_inmates": R.blocked_inmates,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct", "SinglePartition"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_forbidden_operator(spark, small_dir, name):
    plan = physical_plan(PLANS[name](spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_attribution_shuffles_once(spark, small_dir):
    plan = physical_plan(A.position_attribution(spark, small_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "PushedFilters: [Or(IsNull(transaction_id),Not(EqualTo(transaction_id,(not set))))]" in plan


def test_pages_scan_prunes_columns_and_days(spark, small_dir):
    sites, _ = A._sites(spark, small_dir)
    plan = physical_plan(A.credits_from_pages(A._pages(spark, small_dir), sites, A.REPORT_START, A.REPORT_END))
    assert "fetched_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "GreaterThanOrEqual(ga_date,2025-01-01)" in plan


def exchanges_of(df, column: str) -> int:
    """How many exchanges of the plan carry ``column``."""
    return len(re.findall(rf"^\(\d+\) Exchange[^\n]*\nInput [^\n]*\b{column}#", physical_plan(df), re.M))


def test_page_contents_are_shuffled_once_at_most(spark, small_dir):
    assert exchanges_of(A.page_rows(spark, small_dir), "rows") == 1
    sites, _ = A._sites(spark, small_dir)
    assert exchanges_of(A.credits_from_pages(A._pages(spark, small_dir), sites, A.REPORT_START, A.REPORT_END), "rows") <= 1


def grouped_by(df, column: str) -> bool:
    """Whether an aggregate of the plan has ``column`` among its keys."""
    return re.search(rf"^Keys \[\d+\]: [^\n]*\b{column}#", physical_plan(df), re.M) is not None


def test_credits_hold_no_group_per_channel(spark, small_dir):
    sites, _ = A._sites(spark, small_dir)
    assert not grouped_by(A.credits_from_pages(A._pages(spark, small_dir), sites, A.REPORT_START, A.REPORT_END), "channel")


def test_sum_check_groups_by_transaction_alone(spark, small_dir):
    plan = A.credit_sum_check(spark, small_dir)
    assert grouped_by(plan, "tx_key") and not grouped_by(plan, "channel")


def test_revenue_groups_by_its_own_columns_alone(spark, small_dir):
    plan = channel_revenue(spark, small_dir)
    assert grouped_by(plan, "campaign") and not grouped_by(plan, "tx_key")


@pytest.mark.parametrize("query", [A.credit_sum_check, channel_revenue])
def test_reports_are_sorted_only_after_they_are_dealt_out(spark, small_dir, query):
    assert len(re.findall(r"^\(\d+\) Sort\b", physical_plan(query(spark, small_dir)), re.M)) == 1


def test_resumed_batches_send_site_days_to_the_pages(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(sinks, "replace_partitions", lambda rows, *_: plans.append(physical_plan(rows)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        run_resumable(spark, small_dir, new_table_path(spark, "credits"), new_table_path(spark, "ledger"), max_batches=1)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "BroadcastHashJoin LeftSemi" in plans[0]
