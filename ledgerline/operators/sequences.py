"""Journeys that recur: channels that buyers touch one right after another, in the same order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import staged


def longer_journeys(run: Column, span: int) -> Column:
    """The journeys of more than ``span`` and up to twice as many touches in a path, given its
    recurring ones of ``span`` touches as ``run`` (``at``, ``name``), in order.

    Two recurring ones, the second starting ``more`` touches later, spell out a longer one. It can only recur
    itself if one starts at every touch between them.
    """

    def starting(here: Column, index: Column) -> Column:
        unbroken = F.filter(F.slice(run, index + 2, F.lit(span)), lambda x, i: x["at"] == here["at"] + i + 1)
        return F.transform(
            unbroken,
            lambda x: F.struct(here["at"].alias("at"), F.struct((x["at"] - here["at"]).alias("more"), here["name"].alias("head"), x["name"].alias("tail")).alias("journey")),
        )

    return F.flatten(F.transform(run, starting))


def recurring_journeys(credited: DataFrame, least: int = 5, percent: int = 1, site: str = "website") -> DataFrame:
    """``site``, ``journey`` and ``transactions`` for each journey that at least ``least`` of the site's
    transactions, and ``percent`` of a hundred, contain.

    Lengths double from step to step, so that a path of 1,000 touches takes ten steps. Only what recurs is
    made longer. A journey is named by its first place in the table of paths: steps move names, not channels.
    """
    paths = staged(credited.select(F.col(site).alias("site"), F.monotonically_increasing_id().alias("path"), "touches"))
    totals = paths.groupBy("site").agg(F.count("*").alias("paths"))
    enough = (F.col("transactions") >= least) & (F.col("transactions") * 100 >= F.col("paths") * percent)
    places, length, span, found = paths.select("site", "path", F.posexplode("touches").alias("at", "journey")), F.lit(1), 1, None
    while True:
        once = places.groupBy("site", "journey", "path").agg(F.min("at").alias("at"))
        counted = once.groupBy("site", "journey").agg(F.count("*").alias("transactions"), F.min(F.struct("path", "at")).alias("name"))
        recurring = staged(counted.join(totals, "site").where(enough).withColumn("length", length).drop("paths"))
        these = recurring.select("site", "length", "transactions", "name")
        found = these if found is None else found.union(these)
        longest = recurring.where(F.col("length") == span).select("site", "journey", "name")
        if longest.isEmpty():
            break
        runs = places.join(longest, ["site", "journey"]).groupBy("site", "path").agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("run"))
        places = staged(runs.select("site", "path", F.inline(longer_journeys(F.col("run"), span))))
        length, span = F.col("journey.more") + span, span * 2
    journey = F.slice("touches", F.col("name.at") + 1, F.col("length")).alias("journey")
    return found.withColumn("path", F.col("name.path")).join(paths.select("path", "touches"), "path").select(F.col("site").alias(site), journey, "transactions")
