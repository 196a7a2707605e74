"""The attribution job made safe to stop and restart.

The credit table is partitioned by ``ga_date`` and ``view_id`` (one partition
per site-day), and a ledger table lists the site-days whose rows are fully
written. Each run:

1. lists the site-days of the range and removes those already in the ledger;
2. works through the rest in batches of days; for each batch it computes the
   credit rows, **replaces** the batch's site-day partitions (never appends),
   and only then records the batch's site-days in the ledger.

A stop between 2's write and its ledger record leaves a site-day written but
unrecorded; the next run recomputes and replaces it, so it is never doubled.
A stop during the write leaves the table as it was, by the file commit
protocol. Rerunning a finished range finds nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.attribution import _pages, _sites, credits_from_pages
from ledgerline.schemas import CHANNEL_CREDITS
from ledgerline.session import new_table_path
from ledgerline.settings import REPORT_END, REPORT_START
from ledgerline.sources import sinks
from ledgerline.sources.pages import PAGE_KEYS, in_range
from ledgerline.sources.sites import site_day_grid

LEDGER_COLUMNS = ["view_id", "ga_date"]


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    schema = "view_id string, ga_date date, pages bigint, finished_at timestamp"
    return spark.read.schema(schema).parquet(path) if sinks.table_exists(spark, path) else spark.createDataFrame([], schema)


def pending_site_days(spark: SparkSession, pages: DataFrame, sites: DataFrame, ledger_path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Listed site-days of the range with saved pages, and how many, that the ledger does
    not hold yet with as many. A page that arrives after its day was finished makes
    the day pending again; a day without pages waits for them."""
    grid = site_day_grid(sites, start, end).select(*LEDGER_COLUMNS).distinct()
    saved = in_range(pages, start, end).select(*PAGE_KEYS).distinct().groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("pages"))
    known = _ledger(spark, ledger_path).select(*LEDGER_COLUMNS, "pages")
    return saved.join(grid, LEDGER_COLUMNS, "left_semi").join(known, [*LEDGER_COLUMNS, "pages"], "left_anti")


def run_resumable(
    spark: SparkSession,
    data_dir: str,
    target: str,
    ledger: str,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
    batch_days: int = 92,
    max_batches: int | None = None,
) -> int:
    """Processes unfinished site-days of [start, end]; returns the batches run.

    ``max_batches`` stops early after that many batches (a planned stop).
    """
    sites, _ = _sites(spark, data_dir)
    pages = _pages(spark, data_dir)
    done = 0
    day = start
    while day <= end:
        last = min(end, day + dt.timedelta(days=batch_days - 1))
        todo = pending_site_days(spark, pages, sites, ledger, day, last)
        if not todo.isEmpty():
            if max_batches is not None and done >= max_batches:
                return done
            # The batch's site-days go to the pages: a shuffle would move every page's contents.
            batch_pages = pages.join(F.broadcast(todo), LEDGER_COLUMNS, "left_semi")
            rows = credits_from_pages(batch_pages, sites, day, last, keep_view_id=True)
            sinks.replace_partitions(rows, target, ["ga_date", "view_id"])
            stamp = todo.withColumn("finished_at", F.current_timestamp())
            sinks.append_rows(stamp, ledger)
            done += 1
        day = last + dt.timedelta(days=1)
    return done


def attribution_etl_resume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    ledger: str | None = None,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
) -> DataFrame:
    """Runs the restartable attribution job to completion and returns the
    credit table (the same rows one clean run of the job gives)."""
    target = target or new_table_path(spark, "channel_credits")
    ledger = ledger or new_table_path(spark, "channel_credits_ledger")
    run_resumable(spark, data_dir, target, ledger, start, end)
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], CHANNEL_CREDITS)
    return spark.read.parquet(target).select(*[F.col(f.name).cast(f.dataType) for f in CHANNEL_CREDITS.fields])
