"""Planning figures from unbroken spells in custody, whatever bookings they are made of."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_code
from ledgerline.operators import intervals as iv
from ledgerline.settings import AS_OF
from ledgerline.sources.tables import load

RETURN_DAYS = 365


def custody_spells(offenses: DataFrame, keys: Sequence[str], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Unbroken runs of days in custody per ``keys``, from ``lo`` to ``hi``; ``open`` if one of their stays is.
    A stay counts from booking to release, both days included, however long."""
    end = F.coalesce("out_date", iv.timestamp_literal(as_of))
    lo, hi, valid = iv.stay_bounds(F.col("in_date"), end, None)
    stays = offenses.where(valid).select(*keys, lo.alias("lo"), hi.alias("hi"), F.col("out_date").isNull().alias("open"))
    return iv.merge_intervals(stays, keys, "lo", "hi", any_of=["open"])


def return_to_custody(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Releases per month, and how many of those released were back within a year. Releases
    whose year is not over are left out."""
    spells = custody_spells(load(spark, data_dir, "booking_offenses"), ["inmate_number"], as_of)
    back = F.datediff(F.lead("lo").over(Window.partitionBy("inmate_number").orderBy("lo")), F.col("hi"))
    releases = spells.withColumn("back", back).where(~F.col("open") & (F.col("hi") <= F.lit(as_of.date() - dt.timedelta(RETURN_DAYS))))
    return releases.groupBy(F.to_date(F.trunc("hi", "month")).alias("release_month")).agg(
        F.count("*").alias("releases"), F.count(F.when(F.col("back") <= RETURN_DAYS, 1)).alias("returned")
    )


def stay_length_by_court(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The share of stays that outlast each length, per court. A stay still open counts among those that
    could have ended for as long as it has lasted (the product-limit estimate)."""
    offenses = load(spark, data_dir, "booking_offenses").where("court_code IS NOT NULL").withColumn("court_code", normalize_code("court_code"))
    length = (F.datediff("hi", "lo") + 1).cast("int").alias("stay_days")
    counted = custody_spells(offenses, ["court_code", "inmate_number"], as_of).groupBy("court_code", length).agg(
        F.count("*").alias("stays"), F.count(F.when(~F.col("open"), 1)).alias("ended")
    )
    # A court has one row per length at most.
    at_risk = F.sum("stays").over(Window.partitionBy("court_code").orderBy(F.desc("stay_days")))
    rows = counted.withColumn("at_risk", at_risk).where("ended > 0")
    held = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("court_code").orderBy("stay_days"))
    return rows.select("court_code", "stay_days", "at_risk", "ended", held.alias("still_held"))
