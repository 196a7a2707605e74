"""From raw documents to a token file for training, in five stages.

Each stage takes (spark, docs, data folder) and works on all that the one before it
kept. Stages are written to shared storage, so a lost executor costs at most the
stage that runs. All but the last return the columns of ``documents``.

Ids, texts, labels and sources may be null, and rows and ids may be repeated: a null text has
no letter and goes in the first stage; of equal rows one stays. An empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.language import UNKNOWN, identify_language, learn_samples
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.queries import held_out, table, token_index


def free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    taken, name = {column.lower() for column in docs.columns}, "row_id"
    while name in taken:
        name += "_"
    return name


def without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``rows`` less those whose ``row`` is in ``dropped``. These are written first, so that Spark
    knows their size and moves the documents only if they are too many to broadcast."""
    return rows.join(saved(dropped.select(row).distinct()), row, "left_anti").drop(row)


def by_text(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a digest of the text as ``row``, for stages that judge a document by its
    text alone: ids may be null or repeated."""
    return docs.withColumn(row, F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language can be found: those without a letter, such as rows of
    digits. Without any labelled text all others stay."""
    row = free_name(docs)
    rows = by_text(docs, row)
    found = identify_language(rows, learn_samples(docs, ~held_out()), key=row)
    return without(rows, found.where(F.col("lang_pred") == UNKNOWN), row)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates. Rows are numbered, and written so
    that the numbers last, because even equal rows must be told apart here."""
    row = free_name(docs)
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()))
    return without(rows, near_duplicates(rows, key=row).where("not kept"), row)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    row = free_name(docs)
    rows = by_text(docs, row)
    return without(rows, find_leaks(rows, table(spark, sf_dir, "benchmark"), key=row), row)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that the sources have their target weights."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token file and returns its index."""
    return token_index(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the folder's ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
