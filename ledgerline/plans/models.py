"""Other views of who earned a sale, beside the position-based shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.credit import touch_weight
from ledgerline.operators import attribution as attr
from ledgerline.operators import sequences
from ledgerline.operators.journeys import removal_effects
from ledgerline.sources.tables import load


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited conversions per site and channel under four models: position-based, first touch,
    last touch and equal shares.

    Touches are counted by path length first. All credit follows from those whole numbers, so
    the result hardly depends on the order of the sums.
    """
    touches = attr.touch_rows(attr.credited_transactions(load(spark, data_dir, "conversion_paths")))
    first, last = F.col("position") == 1, F.col("position") == F.col("n")
    number = lambda condition: F.sum(condition.cast("long"))
    counted = touches.groupBy("website", "channel", "n").agg(
        number(first).alias("firsts"), number(last).alias("lasts"), number(last & ~first).alias("ends"), number(~first & ~last).alias("middles"), F.count("*").alias("touches")
    )
    n, weight = F.col("n"), lambda position: touch_weight(position, F.col("n"))
    position_based = F.col("firsts") * weight(F.lit(1)) + F.col("ends") * weight(n) + F.when(n > 2, F.col("middles") * weight(F.lit(2))).otherwise(0)
    return counted.groupBy("website", "channel").agg(
        F.sum(position_based).alias("position_based"), F.sum("firsts").alias("first_touch"), F.sum("lasts").alias("last_touch"), F.sum(F.col("touches") / n).alias("linear")
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many observed journeys depend on each channel of a site, and the conversions that this
    credits it with: a check on the fixed position weights."""
    return removal_effects(attr.credited_transactions(load(spark, data_dir, "conversion_paths")))


def recurring_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel sequences that recur on the way to a sale, per site: which channels hand buyers on to which."""
    return sequences.recurring_journeys(attr.credited_transactions(load(spark, data_dir, "conversion_paths")))
