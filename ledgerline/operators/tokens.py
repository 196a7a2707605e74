"""Splitting comma-separated parameter lists into numbered tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_code, split_tokens


def split_to_rows(df: DataFrame, column: str, delimiter: str = ",", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of ``column``: ``id`` from 1 and ``data``.

    Trailing spaces of the whole text are removed first; empty tokens are kept
    and tokens are not trimmed. An empty text gives one empty token and a
    NULL text one NULL token. There is no limit on count or length.
    """
    exploded = df.select(*keep, F.posexplode_outer(split_tokens(column, delimiter)).alias("pos", "data"))
    return exploded.select(*keep, (F.coalesce(F.col("pos"), F.lit(0)) + 1).cast("int").alias("id"), "data")


def request_tokens(requests: DataFrame, column: str, delimiter: str = ",") -> DataFrame:
    """Tokens of one list column of the request table, with their normal form
    (upper case, trailing spaces removed) in ``norm``."""
    keep = tuple(c for c in requests.columns if c not in ("courts", "locations"))
    tokens = split_to_rows(requests, column, delimiter, keep)
    return tokens.withColumn("norm", normalize_code("data"))
