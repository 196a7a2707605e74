"""Attribution kept current while saved report pages arrive.

Pages arrive in fetch order, which is not report order: a page may come
weeks after later days, twice, or after other pages of its own site-day. So
credits cannot be emitted once per page: the first report of a transaction
is decided by page order, and a late page 0 can change credits already
shown. The stream therefore treats each micro-batch as a change set:

1. the batch's pages are unnested once, and their conversions appended to a store of
   flat rows (partitioned by day), which is cheaper to write and to read again than pages;
2. the site-days the batch touched are recomputed from the store, with the
   batch job's operators, and their partitions in the credit table replaced;
3. the days touched have their rows in the daily channel table replaced.

Every step is a replacement keyed by site-day or day, and copies in the store
are dropped on read, so a micro-batch that is replayed after a failure
changes nothing. Progress is kept in the checkpoint folder; a restarted query
continues from its last committed batch. The store plays the part of the
operator state, on shared storage instead of in executor memory, so a hot
site-day never has to fit in one task's state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.attribution import credits_of_views, daily_channel_credits_of
from ledgerline.schemas import CHANNEL_CREDITS, MCF_PAGES
from ledgerline.sources import pages as pg
from ledgerline.sources import sinks

SITE_DAY = ["view_id", "ga_date"]


def read_page_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Saved pages as a stream of Parquet files dropped into ``landing``."""
    return spark.readStream.schema(MCF_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


class CreditRefresher:
    """The micro-batch step of the attribution stream (see the module text)."""

    def __init__(self, sites: DataFrame, store: str, credits: str, daily: str, start: dt.date | None, end: dt.date | None):
        self.sites = sites
        self.store = store
        self.credits = credits
        self.daily = daily
        self.start = start
        self.end = end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        listed = self.sites.select("view_id").distinct()
        fresh = pg.in_range(batch, self.start, self.end).join(listed, "view_id", "left_semi")
        touched = fresh.select(*SITE_DAY).distinct().persist()
        try:
            self._refresh(fresh, touched)
        finally:
            touched.unpersist()

    def _refresh(self, fresh: DataFrame, touched: DataFrame) -> None:
        if touched.isEmpty():
            return
        spark = fresh.sparkSession
        conversions = pg.flatten_paths(pg.ordered_rows(fresh))
        with sinks.open_files(spark):
            sinks.append_rows(conversions, self.store, partition_by=["ga_date"])
        # The days a batch touches lie in the report range (at most one value per
        # calendar day), so they prune the store's and the credit table's day
        # partitions by value instead of scanning all of them.
        days = sorted(r["ga_date"] for r in touched.select("ga_date").distinct().collect())
        on_days = F.col("ga_date").isin(days)
        stored = spark.read.schema(conversions.schema).parquet(self.store).where(on_days).join(F.broadcast(touched), SITE_DAY, "left_semi")
        credits = credits_of_views(stored, self.sites, keep_view_id=True)
        sinks.replace_partitions(credits, self.credits, ["ga_date", "view_id"])
        day_rows = spark.read.schema(credits.schema).parquet(self.credits).where(on_days)
        sinks.replace_partitions(daily_channel_credits_of(day_rows), self.daily, ["ga_date"])


def start_attribution_stream(
    pages: DataFrame,
    sites: DataFrame,
    store: str,
    credits: str,
    daily: str,
    checkpoint: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Starts the stream that keeps the credit table and the daily channel table
    current from the page stream ``pages``. ``store`` is a folder for the conversions
    that have arrived; it belongs to the stream, like ``checkpoint``."""
    writer = pages.writeStream.foreachBatch(CreditRefresher(sites, store, credits, daily, start, end)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_credits(spark: SparkSession, credits: str) -> DataFrame:
    """The credit table written by the stream, in the batch job's columns."""
    if not sinks.table_exists(spark, credits):
        return spark.createDataFrame([], CHANNEL_CREDITS)
    return spark.read.parquet(credits).select(*[F.col(f.name).cast(f.dataType) for f in CHANNEL_CREDITS.fields])


DAILY_COLUMNS = [
    ("ga_date", "date"), ("website", "string"), ("source", "string"), ("medium", "string"),
    ("campaign", "string"), ("credited", "decimal(18,5)"), ("credit_rows", "bigint"),
]


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    """The daily channel table written by the stream."""
    if not sinks.table_exists(spark, daily):
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in DAILY_COLUMNS))
    return spark.read.parquet(daily).select(*[F.col(n).cast(t) for n, t in DAILY_COLUMNS])
