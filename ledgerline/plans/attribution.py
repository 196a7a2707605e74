"""Attribution jobs and reports over a data folder.

Each function takes a session and the folder holding the extracts and returns
a DataFrame; jobs that load a table write it under the session's work folder
(or a given path) and return what was written.

Inputs: ``conversion_paths`` (flattened path exports, one row per reported
conversion), ``mcf_pages`` (saved report responses) and ``view_list`` (the site
list file).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.credit import units_to_decimal
from ledgerline.functions.paths import drop_direct, channel_keys
from ledgerline.operators import attribution as attr
from ledgerline.schemas import CHANNEL_CREDITS
from ledgerline.session import new_table_path
from ledgerline.settings import REPORT_END, REPORT_START, UNSET_TRANSACTION
from ledgerline.sources import pages as pg
from ledgerline.sources import sinks
from ledgerline.sources.sites import parse_site_lines, read_site_lines, site_day_grid as grid_of
from ledgerline.sources.tables import load, table_path

CREDIT_COLUMNS = [f.name for f in CHANNEL_CREDITS.fields]
CHANNEL = ["source", "medium", "campaign"]


def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "conversion_paths")


def _distinct_conversions(paths: DataFrame) -> DataFrame:
    """One row per (website, ga_date, row_seq): rows equal there are copies."""
    return paths.dropDuplicates(["website", "ga_date", "row_seq"])


# ---------------------------------------------------------------- credit table


def position_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit share per site, day, transaction and channel (position-based model)."""
    return attr.position_attribution(_paths(spark, data_dir))


def position_attribution_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-based credit with every '/' removed from the path values first,
    so channel keys always split back into their own source, medium and campaign."""
    return attr.position_attribution(_paths(spark, data_dir), strip_slashes_in_paths=True)


# ---------------------------------------------------------------- path steps


def drop_unset_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions without an unrecorded ('(not set)') transaction id."""
    return attr.drop_unset_transactions(_paths(spark, data_dir))


def first_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reported path of each transaction within a site-day."""
    firsts = attr.first_per_transaction(_paths(spark, data_dir))
    return firsts.select("website", "ga_date", "transaction_id", "row_seq", *attr.PATH_COLUMNS)


def blank_slashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and id cells that are exactly '/' blanked, one row per input row."""
    return attr.blank_slashes(_paths(spark, data_dir))


def _touches(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = attr.touch_arrays(attr.blank_slashes(_distinct_conversions(_paths(spark, data_dir))))
    return rows.withColumn("keys", channel_keys(F.col("src"), F.col("med"), F.col("cmp")))


def zip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches of each conversion: the i-th source, medium and campaign nodes,
    up to the shortest of the three lists."""
    rows = _touches(spark, data_dir)
    exploded = rows.select("website", "ga_date", "row_seq", "src", "med", "cmp", F.posexplode("keys").alias("pos", "channel"))
    return exploded.select(
        "website",
        "ga_date",
        "row_seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get("src", F.col("pos")).alias("source"),
        F.get("med", F.col("pos")).alias("medium"),
        F.get("cmp", F.col("pos")).alias("campaign"),
        "channel",
    )


def drop_direct_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches left after removing direct traffic (kept when nothing else is left)."""
    rows = _touches(spark, data_dir).withColumn("kept", drop_direct("keys"))
    exploded = rows.select(
        "website", "ga_date", "row_seq", F.size("kept").alias("n_touches"), F.posexplode("kept").alias("pos", "channel")
    )
    return exploded.select(
        "website",
        "ga_date",
        "row_seq",
        (F.col("pos") + 1).cast("int").alias("position"),
        "channel",
        F.col("n_touches").cast("int").alias("n_touches"),
    )


def _credited(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.credited_transactions(_paths(spark, data_dir))


def position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every touch of each credited transaction, before summing."""
    w = attr.touch_weights(_credited(spark, data_dir))
    return w.select("website", "ga_date", "transaction_id", "position", F.col("n").cast("int").alias("n"), "channel", "weight")


def sum_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded share per transaction and channel."""
    c = attr.channel_credit(_credited(spark, data_dir))
    return c.select("website", "ga_date", "transaction_id", "channel", "share")


def round_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share per transaction and channel rounded to five places (exact tie rule)."""
    c = attr.channel_credit(_credited(spark, data_dir))
    return c.select("website", "ga_date", "transaction_id", "channel", units_to_decimal(F.col("units")).alias("revenue_proportion"))


def credit_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each transaction's rounded shares are from summing to one."""
    c = attr.channel_credit(_credited(spark, data_dir))
    per_tx = c.groupBy("website", "ga_date", "tx_key", "transaction_id").agg(
        F.count("*").cast("int").alias("n_channels"), F.sum("units").alias("units")
    )
    share_sum = (F.col("units").cast("decimal(15,0)") * F.lit(0.00001).cast("decimal(6,5)")).cast("decimal(10,5)")
    return per_tx.select(
        "website",
        "ga_date",
        "transaction_id",
        "n_channels",
        share_sum.alias("share_sum"),
        (share_sum - F.lit(1)).cast("decimal(10,5)").alias("off_by"),
    )


def path_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited transactions per site by touch count after direct removal."""
    tx = _credited(spark, data_dir)
    return tx.groupBy("website", F.col("n").cast("int").alias("n_touches")).agg(F.count("*").alias("transactions"))


# ---------------------------------------------------------------- reports on the credit table


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.position_attribution(_paths(spark, data_dir))


def _sum_credit() -> F.Column:
    return F.sum("revenue_proportion").cast("decimal(18,5)")


def channel_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited conversions per site and channel over the whole period."""
    return _credits(spark, data_dir).groupBy("website", *CHANNEL).agg(
        _sum_credit().alias("credited"), F.count("*").alias("transactions")
    )


def daily_channel_credits_of(credits: DataFrame) -> DataFrame:
    """Credited conversions per day, site and channel, from credit rows."""
    return credits.groupBy("ga_date", "website", *CHANNEL).agg(
        _sum_credit().alias("credited"), F.count("*").alias("credit_rows")
    )


def daily_channel_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited conversions per day, site and channel."""
    return daily_channel_credits_of(_credits(spark, data_dir))


def weekly_channel_credits_of(credits: DataFrame, first_day: F.Column, last_day: F.Column) -> DataFrame:
    """Weekly totals of credit rows with the change from the week before. A week without
    credits counts as zero, so a channel's first week and its fall to zero show their
    whole change; only before ``first_day``'s week nothing is known (NULL)."""
    monday = lambda day: F.to_date(F.date_trunc("week", day))
    weekly = credits.groupBy(monday(F.col("ga_date")).alias("week"), "website", *CHANNEL).agg(
        _sum_credit().alias("credited"), F.count("*").alias("credit_rows")
    )
    # Each total stands in its own week and, as the previous figure, in the next.
    zero = F.lit(0).cast("decimal(18,5)")
    placed = F.array(
        F.struct(F.col("week"), F.col("credited"), F.col("credit_rows"), zero.alias("previous")),
        F.struct(F.date_add("week", 7).alias("week"), zero.alias("credited"), F.lit(0).cast("long").alias("credit_rows"), F.col("credited").alias("previous")),
    )
    both = weekly.select("website", *CHANNEL, F.inline(placed)).groupBy("week", "website", *CHANNEL).agg(
        *(F.sum(c).cast("decimal(18,5)").alias(c) for c in ("credited", "previous")), F.sum("credit_rows").alias("credit_rows")
    )
    previous = F.when(F.col("week") > monday(first_day), F.col("previous"))
    return both.where(F.col("week") <= monday(last_day)).select(
        "week", "website", *CHANNEL, "credited", "credit_rows", previous.alias("previous"),
        (F.col("credited") - previous).cast("decimal(18,5)").alias("change"),
    )


def weekly_channel_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited conversions per week (starting Monday), site and channel, with the
    previous week's figure and the change from it, for spotting campaign shifts."""
    days = load(spark, data_dir, "conversion_paths")
    first, last = (days.agg(of("ga_date")).scalar() for of in (F.min, F.max))
    return weekly_channel_credits_of(_credits(spark, data_dir), first, last)


def top_channels_per_site(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` channels with the most credited conversions on each site."""
    totals = channel_credit_totals(spark, data_dir)
    w = Window.partitionBy("website").orderBy(F.col("credited").desc(), *[F.col(c).asc() for c in CHANNEL])
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("website", F.col("rank").cast("int").alias("rank"), *CHANNEL, "credited")


def approx_channel_reach(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct transactions (day and id) each channel touched per site.

    HyperLogLog sketches (DataSketches) merge map-side, so a hot channel costs
    one sketch per task instead of its transaction list; small groups stay in
    the sketch's exact list mode.
    """
    credits = _credits(spark, data_dir)
    tid = F.coalesce(F.concat(F.lit("v"), F.col("transaction_id")), F.lit("n"))
    key = F.concat(F.col("ga_date").cast("string"), F.lit("|"), tid)
    return credits.groupBy("website", *CHANNEL).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias("reach")
    )


# ---------------------------------------------------------------- data quality


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids reported more than once within a site-day."""
    paths = attr.drop_unset_transactions(_paths(spark, data_dir))
    grouped = paths.groupBy("website", "ga_date", "transaction_id").agg(
        F.count("*").alias("reports"),
        F.count_distinct(*attr.PATH_COLUMNS).alias("distinct_paths"),
        F.min("row_seq").alias("first_seq"),
    )
    return grouped.where(F.col("reports") >= 2)


def cross_day_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids credited on more than one day of the same site."""
    tid = F.col("transaction_id")
    paths = _paths(spark, data_dir).where(tid.isNotNull() & (tid != F.lit(UNSET_TRANSACTION)))
    per_day = paths.select("website", "transaction_id", "ga_date").distinct()
    grouped = per_day.groupBy("website", "transaction_id").agg(
        F.count("*").alias("days"), F.min("ga_date").alias("first_date"), F.max("ga_date").alias("last_date")
    )
    return grouped.where(F.col("days") >= 2)


def mismatched_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions whose three paths have different node counts."""
    rows = attr.mismatched_lengths(_distinct_conversions(_paths(spark, data_dir)))
    return rows.select(
        "website", "ga_date", "row_seq", "transaction_id",
        F.col("source_nodes").cast("int"), F.col("medium_nodes").cast("int"), F.col("campaign_nodes").cast("int"),
    )


# ---------------------------------------------------------------- site list and saved pages


def _sites(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_site_lines(read_site_lines(spark, table_path(data_dir, "view_list")))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "mcf_pages")


def read_sites(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Website and view id pairs of the site list; lines without ';' are written
    to a rejects table."""
    sites, rejects = _sites(spark, data_dir)
    sinks.write_snapshot(rejects, rejects_path or new_table_path(spark, "site_list_rejects"))
    return sites


def site_day_grid(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Every listed site paired with every day of the range."""
    sites, _ = _sites(spark, data_dir)
    return grid_of(sites, start, end)


def drop_empty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved pages carrying conversion rows, with their row counts."""
    return pg.page_summary(_pages(spark, data_dir)).select(
        "view_id", "ga_date", "page", F.col("n_rows").cast("int"), "total_results"
    )


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported conversion of the saved pages."""
    return pg.page_rows(_pages(spark, data_dir))


def flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved pages as the flat path table."""
    return pg.flatten_paths(pg.page_rows(_pages(spark, data_dir)))


def late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages first fetched more than a day after the day they report."""
    first = _pages(spark, data_dir).groupBy(*pg.PAGE_KEYS).agg(F.min("fetched_at").alias("fetched_at"))
    late = first.withColumn("days_late", F.datediff(F.to_date("fetched_at"), F.col("ga_date")).cast("int"))
    return late.where(F.col("days_late") > 1)


def missing_site_days(spark: SparkSession, data_dir: str, start: dt.date = REPORT_START, end: dt.date = REPORT_END) -> DataFrame:
    """Listed site-days in the range for which no page was saved."""
    grid = site_day_grid(spark, data_dir, start, end).distinct()
    saved = pg.in_range(_pages(spark, data_dir), start, end).select("view_id", "ga_date").distinct()
    return grid.join(saved, ["view_id", "ga_date"], "left_anti").select("website", "view_id", "ga_date")


def incomplete_site_days(spark: SparkSession, data_dir: str, refetch_path: str | None = None) -> DataFrame:
    """Site-days whose saved pages hold fewer rows than reported; the list is
    also written as the table of site-days to fetch again."""
    pages = pg.distinct_pages(_pages(spark, data_dir))
    per_day = pages.groupBy("view_id", "ga_date").agg(
        F.max("totalResults").alias("total_results"),
        F.count("*").cast("int").alias("pages_saved"),
        F.sum(F.coalesce(F.size("rows"), F.lit(0)).cast("long")).alias("rows_saved"),
    )
    short = per_day.where(F.col("rows_saved") < F.col("total_results"))
    target = refetch_path or new_table_path(spark, "refetch_site_days")
    sinks.write_snapshot(short, target)
    return spark.read.parquet(target).select("view_id", "ga_date", "total_results", "pages_saved", "rows_saved")


# ---------------------------------------------------------------- the whole job


def listed_pages(pages: DataFrame, sites: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Pages of listed views, and of the site-days (``view_id``, ``ga_date``) in ``only`` if given."""
    pages = pg.spread_out(pages).join(sites.select("view_id").distinct(), "view_id", "left_semi")
    return pages if only is None else pages.join(F.broadcast(only), ["view_id", "ga_date"], "left_semi")


def credits_of_views(paths: DataFrame, sites: DataFrame, keep: Sequence[str] = (), keep_view_id: bool = False) -> DataFrame:
    """Credit rows of conversions by view; each site-list line attaches its website."""
    credits = attr.position_attribution(paths, site="view_id", keep=keep)
    return credits.join(sites, "view_id").select(*CREDIT_COLUMNS, *keep, *(["view_id"] if keep_view_id else []))


def credits_from_pages(
    pages: DataFrame,
    sites: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    keep_view_id: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Credit rows of every listed site-day, computed from saved pages.

    Pages of unlisted views are dropped first. Pages are unnested where they are read (only
    a few large files are dealt out first), and conversions are shuffled once, by view, day and transaction. Then each site-list line attaches
    its website (a line listed twice yields its rows twice). ``keep`` names columns of
    the kept conversion to pass on, such as ``conversion_value``.
    """
    pages = listed_pages(pg.in_range(pages, start, end), sites)
    return credits_of_views(pg.flatten_paths(pg.ordered_rows(pages), keep), sites, keep, keep_view_id)


def attribution_etl(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: dt.date = REPORT_START,
    end: dt.date = REPORT_END,
) -> DataFrame:
    """The whole attribution job: site list and saved pages to credit rows,
    appended to the credit table (partitioned by ``ga_date``)."""
    sites, _ = _sites(spark, data_dir)
    credits = credits_from_pages(_pages(spark, data_dir), sites, start, end)
    target = target or new_table_path(spark, "channel_credits")
    sinks.append_rows(credits, target, partition_by=["ga_date"])
    return spark.read.schema(CHANNEL_CREDITS).parquet(target).select(*CREDIT_COLUMNS)
