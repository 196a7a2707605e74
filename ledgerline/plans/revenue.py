"""Attribution jobs over raw responses, money per channel, and corrections of loaded credits.

The credit table is loaded day by day and only ever appended to. Pages that arrive after
a day's run change its credits; ``credit_corrections`` says how.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import attribution as attr
from ledgerline.operators.differences import row_changes
from ledgerline.operators.intervals import timestamp_literal
from ledgerline.plans.attribution import CHANNEL, CREDIT_COLUMNS, _pages, _sites, credits_from_pages, credits_of_views, listed_pages
from ledgerline.schemas import CHANNEL_CREDITS
from ledgerline.session import new_table_path
from ledgerline.settings import REPORT_END, REPORT_START
from ledgerline.sources import pages as pg
from ledgerline.sources import responses as rs
from ledgerline.sources import sinks
from ledgerline.sources.sites import parse_site_lines, read_site_lines

RUN_HOURS_AFTER = 36  # a day's run starts at noon of the next day


def report_range(start: dt.date | None, end: dt.date | None, now: dt.datetime | None = None) -> tuple[dt.date, dt.date]:
    """The days to cover: from ``start`` to ``end``, or else yesterday alone, as seen at ``now`` (the current time)."""
    yesterday = (now or dt.datetime.now()).date() - dt.timedelta(days=1)
    return start or end or yesterday, end or start or yesterday


def attribution_from_responses(
    spark: SparkSession,
    site_list: str,
    responses: str,
    target: str | None = None,
    rejects: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The attribution job on its raw inputs: a text file of sites and a folder of JSON responses.

    Credit rows are appended to the table at ``target``, partitioned by day; this run's rows are
    returned. Without a range only yesterday is covered. Refused and broken responses
    of the range are written to ``rejects`` with their text.
    """
    start, end = report_range(start, end, now)
    sites, _ = parse_site_lines(read_site_lines(spark, site_list, fmt="text"))
    parsed = rs.parse_responses(pg.in_range(rs.read_responses(spark, responses), start, end))
    sinks.write_snapshot(rs.rejected(parsed), rejects or new_table_path(spark, "rejected_responses"))
    credits = credits_from_pages(parsed.where(F.col("status") == rs.USABLE), sites, None, None)
    run = new_table_path(spark, "credits_of_run")
    sinks.append_rows(credits, run, partition_by=["ga_date"])
    rows = spark.read.schema(CHANNEL_CREDITS).parquet(run).select(*CREDIT_COLUMNS)
    if target:
        sinks.append_rows(rows, target, partition_by=["ga_date"])
    return rows


def sorted_responses(spark: SparkSession, responses: str, rejects: str | None = None) -> DataFrame:
    """Every saved page's status and number of conversions; copies of a page count once. Refused
    and broken responses are written to ``rejects`` with their text.

    If a page was saved several times, its best response counts: a refusal that was fetched
    again successfully is no gap.
    """
    parsed = rs.parse_responses(rs.read_responses(spark, responses))
    sinks.write_snapshot(rs.rejected(parsed), rejects or new_table_path(spark, "rejected_responses"))
    known = F.col("status").isin(rs.EMPTY, rs.USABLE)
    conversions = F.when(known, F.coalesce(F.size("rows"), F.lit(0)).cast("long"))
    rank = {rs.BROKEN: 0, rs.REFUSED: 1, rs.EMPTY: 2, rs.USABLE: 3}
    order = F.coalesce(*(F.when(F.col("status") == status, F.lit(place)) for status, place in rank.items()))
    best = parsed.groupBy(*pg.PAGE_KEYS).agg(F.max(F.struct(order.alias("order"), F.col("status"), conversions.alias("conversions"))).alias("best"))
    return best.select(*pg.PAGE_KEYS, "best.status", "best.conversions")


def channel_revenue(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Money credited to each channel per site and month: every transaction's value, as reported with
    the path that counts, times the channel's rounded share. The sums are exact. A value that is missing
    or no number counts as 0."""
    sites, _ = _sites(spark, data_dir)
    credits = credits_from_pages(_pages(spark, data_dir), sites.distinct(), start, end, keep=["conversion_value"])
    value = F.coalesce(F.expr("try_cast(conversion_value AS DECIMAL(20,2))"), F.lit(0).cast("decimal(20,2)"))
    return credits.groupBy(F.to_date(F.trunc("ga_date", "month")).alias("month"), "website", *CHANNEL).agg(
        F.sum(value * F.col("revenue_proportion")).cast("decimal(28,7)").alias("revenue")
    )


def reports_with_late_ones(reports: DataFrame) -> DataFrame:
    """All reports of each transaction that has a ``late`` one.

    Most transactions on late pages stand on no other page. Those that do are found first, by a hash of
    their keys, so that only their reports are fetched from the other pages; two
    transactions with equal hashes do no harm, as unchanged credits cancel out.
    """
    hashed = attr.drop_unset_transactions(reports).withColumn("_tx", F.xxhash64("view_id", "ga_date", "transaction_id"))
    both = hashed.groupBy("_tx").agg(F.max("late").alias("any"), F.min("late").alias("all")).where("any AND NOT all").select("_tx")
    # Written first: its true size decides whether it is sent to the reports or they are shuffled.
    earlier = hashed.where("NOT late").join(sinks.staged(both), "_tx", "left_semi")
    return sinks.staged(hashed.where("late").unionByName(earlier).drop("_tx"))


def credit_corrections(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Credit rows to ``add`` to the table that the daily runs loaded, and to ``remove`` from it.

    A day's run saw the pages fetched by noon of the next day. Credits of a site-day depend on
    its own pages only, and within it those of a transaction on its own reports. So just transactions
    that a later page reports are computed again, from what the run saw and from all pages.
    """
    pages = pg.in_range(_pages(spark, data_dir), start, end)
    sites, _ = _sites(spark, data_dir)
    late = F.col("fetched_at") > F.col("ga_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOURS_AFTER} HOURS")
    days = pages.where(late).select("view_id", "ga_date").distinct()
    marked = listed_pages(pages, sites, only=days).withColumn("late", F.coalesce(late, F.lit(True)))
    reports = reports_with_late_ones(pg.flatten_paths(pg.ordered_rows(marked, ["late"]), ["late"]))
    loaded, wanted = (credits_of_views(some, sites) for some in (reports.where("NOT late"), reports))
    return row_changes(loaded, wanted)
