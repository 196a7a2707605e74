"""Saved report responses: pages of conversion-path rows per site and day.

Each page holds up to 10,000 rows of five positional cells: the source, medium
and campaign node lists, then the transaction id and the conversion value. A
page may have been saved more than once; copies are identical.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.paths import path_string
from ledgerline.schemas import MCF_PAGES

PAGE_KEYS = ["view_id", "ga_date", "page"]


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved pages with their nested schema, from Parquet or from JSON lines."""
    reader = spark.read.schema(MCF_PAGES)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def in_range(pages: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Pages of days from ``start`` to ``end``; the filter reaches the scan."""
    if start is not None:
        pages = pages.where(F.col("ga_date") >= F.lit(start))
    if end is not None:
        pages = pages.where(F.col("ga_date") <= F.lit(end))
    return pages


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One copy of each (view_id, ga_date, page); copies are identical."""
    return pages.dropDuplicates(PAGE_KEYS)


def non_empty_pages(pages: DataFrame) -> DataFrame:
    """Pages carrying at least one conversion row."""
    return pages.where(F.col("rows").isNotNull() & (F.size("rows") > 0))


def spread_out(pages: DataFrame) -> DataFrame:
    """``pages`` dealt out one by one if they lie in fewer splits than there are cores to
    unnest them; else as they are, without a shuffle. ``pages`` must be a plain scan."""
    if pages.rdd.getNumPartitions() >= pages.sparkSession.sparkContext.defaultParallelism:
        return pages
    return pages.repartition(*PAGE_KEYS)


def _conversions(pages: DataFrame, row_seq: Column, keep: Sequence[str] = ()) -> DataFrame:
    """The cells of every row of ``pages``. ``row_seq`` may use ``pos``, the row's place in its page.
    ``keep`` names further columns of ``pages`` to pass on."""
    rows = pages.select("*", F.posexplode("rows").alias("pos", "cells"))
    cell = F.col("cells")
    return rows.select(
        "view_id",
        "ga_date",
        row_seq.alias("row_seq"),
        F.get(cell, 0)["conversionPathValue"]["nodeValue"].alias("source_nodes"),
        F.get(cell, 1)["conversionPathValue"]["nodeValue"].alias("medium_nodes"),
        F.get(cell, 2)["conversionPathValue"]["nodeValue"].alias("campaign_nodes"),
        F.get(cell, 3)["primitiveValue"].alias("transaction_id"),
        F.get(cell, 4)["primitiveValue"].alias("conversion_value"),
        *keep,
    )


def ordered_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per reported conversion, with a ``row_seq`` that grows in response order within
    its site-day but leaves gaps. Nothing is shuffled; a page saved twice gives its rows twice,
    with equal ``row_seq``, which does no harm where one row per transaction is kept. ``keep``
    names further columns of ``pages`` to pass on."""
    place = F.shiftleft(F.col("page").cast("long"), 32) + F.col("pos")
    return _conversions(non_empty_pages(pages).select(*PAGE_KEYS, "rows", *keep), place, keep)


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per reported conversion, numbered from 1 without gaps within its site-day.

    ``row_seq`` follows page order, then position in the page: each page's offset is
    the running total of the row counts of the pages before it. Contents are shuffled once,
    page by page, so that a busy site-day is shared by many tasks; the offsets
    come from a scan of their own, which passes on no more than a count per page.
    """
    pages = non_empty_pages(pages)
    counts = pages.groupBy(*PAGE_KEYS).agg(F.max(F.size("rows")).cast("long").alias("n_rows"))
    earlier = Window.partitionBy("view_id", "ga_date").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*PAGE_KEYS, F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("page_offset"))
    contents = pages.select(*PAGE_KEYS, "rows").repartition(*PAGE_KEYS).dropDuplicates(PAGE_KEYS)
    return _conversions(contents.join(offsets, PAGE_KEYS), F.col("page_offset") + F.col("pos") + 1)


def flatten_paths(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The flat path table: three path strings and the transaction id per conversion.
    ``keep`` names further columns of ``rows`` to pass on."""
    return rows.select(
        "view_id",
        "ga_date",
        "row_seq",
        path_string("source_nodes").alias("source_path"),
        path_string("medium_nodes").alias("medium_path"),
        path_string("campaign_nodes").alias("campaign_path"),
        "transaction_id",
        *keep,
    )


def page_summary(pages: DataFrame) -> DataFrame:
    """Pages that carry rows, with their row counts."""
    return non_empty_pages(distinct_pages(pages)).select(
        *PAGE_KEYS,
        F.size("rows").alias("n_rows"),
        F.col("totalResults").alias("total_results"),
    )
