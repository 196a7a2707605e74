"""The site list: one ``website;view_id`` line per analytics view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import VIEW_LIST


def read_site_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw lines of a site list, from a Parquet table of lines or a text file."""
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.schema(VIEW_LIST).parquet(path)


def parse_site_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits lines into (sites, rejects).

    Empty lines are skipped. ``website`` is the text before the first ';' and
    ``view_id`` the text after it, up to any next ';', both unchanged. A
    non-empty line without ';' goes to the rejects. Repeated lines stay repeated.
    """
    kept = lines.where(F.col("line").isNotNull() & (F.col("line") != ""))
    has_sep = F.instr(F.col("line"), ";") > 0
    parts = F.split(F.col("line"), ";", -1)
    sites = kept.where(has_sep).select(F.get(parts, 0).alias("website"), F.get(parts, 1).alias("view_id"))
    rejects = kept.where(~has_sep).select("line")
    return sites, rejects


def site_day_grid(sites: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every site paired with every day from ``start`` to ``end``, both included.

    The days are generated per site row, so no cross join is planned; a
    reversed range gives no rows.
    """
    if end < start:
        return sites.select("website", "view_id", F.lit(None).cast("date").alias("ga_date")).limit(0)
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return sites.select("website", "view_id", F.explode(days).alias("ga_date"))
