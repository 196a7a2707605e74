"""A lasting history of a table that each extract replaces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.intervals import timestamp_literal
from ledgerline.sources import sinks

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def updated_history(history: DataFrame | None, extract: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """``history`` (None: not begun) brought up to date from the ``extract`` taken at ``taken_at``.

    Each different row is valid from the first extract that has it until the first one that lacks it. A row that
    comes back later opens anew. NULLs are equal, and repeated rows count once. The same
    extract again changes nothing; extracts must come in order of time.
    """
    columns, clock = extract.columns, timestamp_literal(taken_at)
    rows = extract.select(*columns, F.lit(None).cast("timestamp_ntz").alias(VALID_FROM), F.lit(True).alias("_here"))
    if history is not None:
        rows = rows.union(history.where(F.col(VALID_TO).isNull()).select(*columns, VALID_FROM, F.lit(False)))
    latest = rows.groupBy(*columns).agg(F.min(VALID_FROM).alias(VALID_FROM), F.max("_here").alias("_here"))
    latest = latest.select(*columns, F.coalesce(VALID_FROM, clock).alias(VALID_FROM), F.when(~F.col("_here"), clock).alias(VALID_TO))
    return latest if history is None else latest.union(history.where(F.col(VALID_TO).isNotNull()).select(*latest.columns))


def record_extract(extract: DataFrame, path: str, taken_at: dt.datetime) -> None:
    """Brings the history table at ``path`` up to date, or begins it. Readers see the table as it was
    until the new one is complete."""
    spark = extract.sparkSession
    history = sinks.read_table(spark, path) if sinks.table_exists(spark, path) else None
    sinks.write_snapshot(updated_history(history, extract, taken_at), path)
