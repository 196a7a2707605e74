"""Position-based multi-touch attribution on conversion paths.

Input rows are reported conversions: a site column, ``ga_date``,
``transaction_id``, ``row_seq`` (response order within the site-day) and the
three ``' > '``-joined path strings. The steps are:

1. drop conversions whose transaction id was not recorded;
2. keep the first report of each transaction per site-day;
3. blank cells that are exactly '/' (or, when asked, remove every '/');
4. pair the source, medium and campaign nodes into touches, cut to the
   shortest list, and key each touch by its channel;
5. drop direct-traffic touches unless nothing else is left;
6. weigh touches by position and add up each channel's weights;
7. round each channel's share to five places.

Only step 2 shuffles (on site, day and transaction); all later steps work within
a transaction's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.credit import DEFAULT_WEIGHTS, PositionWeights, channel_share, credit_units, touch_weight, units_to_decimal
from ledgerline.functions.paths import blank_slash, channel_keys, channel_part, drop_direct, path_nodes, strip_slashes, touch_count
from ledgerline.operators.groups import first_per_key, spread_by_key
from ledgerline.settings import UNSET_TRANSACTION

PATH_COLUMNS = ["source_path", "medium_path", "campaign_path"]


def drop_unset_transactions(paths: DataFrame) -> DataFrame:
    """Drops conversions whose transaction id is exactly '(not set)'; NULL ids stay."""
    tid = F.col("transaction_id")
    return paths.where(tid.isNull() | (tid != F.lit(UNSET_TRANSACTION)))


def first_per_transaction(paths: DataFrame, site: str = "website") -> DataFrame:
    """The first report (lowest ``row_seq``) of each transaction within a site-day.

    Few transactions are reported twice, so reports are dealt out as they are read, and each
    task sorts its share of transactions alone. Otherwise tasks would first sort all that they
    read, and hold more in memory the larger the files are.
    """
    keys = [site, "ga_date", "transaction_id"]
    return first_per_key(spread_by_key(drop_unset_transactions(paths), keys), keys, ["row_seq"])


def blank_slashes(paths: DataFrame) -> DataFrame:
    """Path and id cells that are exactly '/' become ''."""
    return paths.withColumns({c: blank_slash(c) for c in PATH_COLUMNS + ["transaction_id"]})


def touch_arrays(paths: DataFrame) -> DataFrame:
    """Adds the three node lists ``src``, ``med`` and ``cmp``."""
    return paths.withColumns(
        {"src": path_nodes("source_path"), "med": path_nodes("medium_path"), "cmp": path_nodes("campaign_path")}
    )


def credited_transactions(paths: DataFrame, site: str = "website", strip_slashes_in_paths: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per credited transaction with its touches after direct removal.

    Columns: ``site``, ``ga_date``, ``tx_key`` (the id as grouped),
    ``transaction_id`` (as output), ``touches`` (channel keys in path order),
    ``n`` (their count) and the kept report's columns that ``keep`` names.
    """
    firsts = first_per_transaction(paths, site).withColumn("tx_key", F.col("transaction_id"))
    if strip_slashes_in_paths:
        cleaned = firsts.withColumns({c: strip_slashes(c) for c in PATH_COLUMNS})
    else:
        cleaned = blank_slashes(firsts)
    # The keys are a column of their own, as Spark would make them again for each use in drop_direct.
    keyed = touch_arrays(cleaned).withColumn("_keys", channel_keys(F.col("src"), F.col("med"), F.col("cmp")))
    return keyed.select(site, "ga_date", "tx_key", "transaction_id", drop_direct("_keys").alias("touches"), *keep).withColumn(
        "n", F.size("touches")
    )


def touch_rows(credited: DataFrame, site: str = "website", keep: Sequence[str] = ()) -> DataFrame:
    """One row per remaining touch: ``position`` from 1, ``n`` and ``channel``."""
    # The outer form keeps Spark from copying the touches expression into an
    # inferred non-empty filter; a path always has at least one touch.
    exploded = credited.select(
        site, "ga_date", "tx_key", "transaction_id", "n", *keep, F.posexplode_outer("touches").alias("pos", "channel")
    ).where(F.col("channel").isNotNull())
    return exploded.withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def touch_weights(credited: DataFrame, site: str = "website", weights: PositionWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each touch's weight under the position-based model."""
    rows = touch_rows(credited, site)
    return rows.withColumn("weight", touch_weight(F.col("position"), F.col("n"), weights))


def with_channels(credited: DataFrame) -> DataFrame:
    """Adds ``channels``: each different channel of a path once, whether it holds the first and
    the last touch, and its number of middle touches.

    Equal touches become neighbours by sorting them within their row, so no row per touch is
    made, grouped or held in memory.
    """
    n, size = F.col("n"), F.size("_runs")
    starts = F.filter(
        F.transform("_sorted", lambda channel, i: F.struct(channel.alias("channel"), i.alias("at"))),
        lambda touch: (touch["at"] == 0) | (touch["channel"] != F.get("_sorted", touch["at"] - 1)),
    )

    def counted(run: Column, i: Column) -> Column:
        touches = F.when(i + 1 < size, F.get("_runs", i + 1)["at"]).otherwise(n) - run["at"]
        is_first, is_last = run["channel"] == F.get("touches", F.lit(0)), run["channel"] == F.get("touches", n - 1)
        middles = F.when(n > 2, touches - is_first.cast("int") - is_last.cast("int")).otherwise(0)
        return F.struct(
            run["channel"].alias("channel"), is_first.alias("holds_first"), is_last.alias("holds_last"), middles.cast("long").alias("middles")
        )

    runs = credited.withColumn("_sorted", F.sort_array("touches")).withColumn("_runs", starts)
    return runs.withColumn("channels", F.transform("_runs", counted)).drop("_sorted", "_runs")


def channel_positions(credited: DataFrame, site: str = "website", keep: Sequence[str] = ()) -> DataFrame:
    """Per transaction and channel: whether it holds the first and the last
    touch, its number of middle touches, and the path's touch count."""
    # The outer form has the same reason as in touch_rows.
    rows = with_channels(credited).select(site, "ga_date", "tx_key", "transaction_id", "n", *keep, F.inline_outer("channels"))
    return rows.where(F.col("channel").isNotNull())


def channel_credit(credited: DataFrame, site: str = "website", weights: PositionWeights = DEFAULT_WEIGHTS, keep: Sequence[str] = ()) -> DataFrame:
    """Per transaction and channel: ``share`` (exact, DOUBLE) and ``units``
    (rounded, in 0.00001)."""
    pos = channel_positions(credited, site, keep)
    args = (F.col("holds_first"), F.col("holds_last"), F.col("middles"), F.col("n"))
    return pos.select(
        site,
        "ga_date",
        "tx_key",
        "transaction_id",
        "channel",
        channel_share(*args, weights).alias("share"),
        credit_units(*args, weights).alias("units"),
        F.col("holds_last"),
        *keep,
    )


def credit_rows(credits: DataFrame, site: str = "website", keep: Sequence[str] = ()) -> DataFrame:
    """The credit table's seven columns; source, medium and campaign are the
    channel key's first three '/'-separated parts."""
    return credits.select(
        "ga_date",
        F.col(site).alias("website") if site != "website" else F.col("website"),
        "transaction_id",
        channel_part("channel", 0).alias("source"),
        channel_part("channel", 1).alias("medium"),
        channel_part("channel", 2).alias("campaign"),
        units_to_decimal(F.col("units")).alias("revenue_proportion"),
        *keep,
    )


def position_attribution(
    paths: DataFrame,
    site: str = "website",
    strip_slashes_in_paths: bool = False,
    weights: PositionWeights = DEFAULT_WEIGHTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Credit share of each channel on each credited transaction's path.

    Returns ``ga_date, <site>, transaction_id, source, medium, campaign,
    revenue_proportion`` (DECIMAL(6,5)); with ``site='view_id'`` the site
    column keeps its name so that a site list can be joined on afterwards.
    Columns that ``keep`` names come from the report that was kept.
    """
    credits = channel_credit(credited_transactions(paths, site, strip_slashes_in_paths, keep), site, weights, keep)
    out = credit_rows(credits, site, keep)
    return out if site == "website" else out.withColumnRenamed("website", site)


def mismatched_lengths(paths: DataFrame) -> DataFrame:
    """Node counts of the three paths, for conversions where they differ."""
    arrays = touch_arrays(paths)
    counts = arrays.select(
        "*",
        F.size("src").alias("source_nodes"),
        F.size("med").alias("medium_nodes"),
        F.size("cmp").alias("campaign_nodes"),
    )
    equal = (F.col("source_nodes") == F.col("medium_nodes")) & (F.col("medium_nodes") == F.col("campaign_nodes"))
    return counts.where(~equal)


__all__ = [
    "PATH_COLUMNS",
    "blank_slashes",
    "channel_credit",
    "channel_positions",
    "credit_rows",
    "credited_transactions",
    "drop_unset_transactions",
    "first_per_transaction",
    "mismatched_lengths",
    "position_attribution",
    "touch_arrays",
    "touch_count",
    "touch_rows",
    "touch_weights",
    "with_channels",
]
