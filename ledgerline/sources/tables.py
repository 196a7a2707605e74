"""Readers for the extracts kept as Parquet tables in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``data_dir`` with its declared schema.

    The schema is fixed, so no file footers are sampled for inference, and the
    scan reads only the columns and row groups a plan needs.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
