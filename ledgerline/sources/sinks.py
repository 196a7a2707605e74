"""Writers for job outputs.

Every writer goes through Spark's file commit protocol, so a failed or
restarted job never leaves a half-written table: a snapshot is written beside
the table and takes its place when it is complete, an append adds whole files, and
a partition replacement swaps exactly the partitions present in its input.
Replaced partitions are deleted shortly before the new ones take their place. A job that can
compute them again repeats the replacement after a failure; one that cannot
uses ``switch_partitions``, which keeps the new rows aside until all are in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerline.session import new_table_path


def balanced(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` rebalanced for a partitioned write: adaptive execution gathers
    each partition value into few tasks and splits oversized ones, so the write
    makes neither one file per task and value nor one huge file for a hot
    value. Unpartitioned writes keep their partitioning (no extra shuffle)."""
    return df.hint("rebalance", *partition_by) if partition_by else df


OPEN_FILES = 64


@contextmanager
def open_files(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep up to ``OPEN_FILES`` files open in a task, one per
    partition. By default Spark sorts a task's rows by partition first, which holds all of
    them in memory; now only rows of further partitions are sorted."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Replaces the table's whole contents with ``df``.

    The rows are written to a new folder beside ``path`` first. Only a complete table
    takes the name ``path``; the one before it, if any, is kept as
    ``path`` + ``.before-...`` for its owner to remove. ``df`` may read from ``path``.
    ``sort_by`` orders rows within each written file only (no global sort).
    """
    df = balanced(df, partition_by)
    if sort_by:
        # The partition columns lead: the write would otherwise sort by them again and undo this order.
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    mark, table = uuid.uuid4().hex[:12], path.rstrip("/")
    with open_files(df.sparkSession):
        writer.parquet(f"{table}.new-{mark}")
    _switch(df.sparkSession, table, f"{table}.new-{mark}", f"{table}.before-{mark}")


def _switch(spark: SparkSession, table: str, new: str, before: str) -> None:
    """Renames ``table`` to ``before`` and ``new`` to ``table``, or leaves ``table`` as it was."""
    paths = spark._jvm.org.apache.hadoop.fs.Path
    files = paths(table).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    existed = files.exists(paths(table))
    if existed and not files.rename(paths(table), paths(before)):
        raise OSError(f"cannot rename {table}; the new table is in {new}")
    if not files.rename(paths(new), paths(table)):
        if existed:
            files.rename(paths(before), paths(table))
        raise OSError(f"cannot rename {new} to {table}")
    spark.catalog.refreshByPath(table)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Appends ``df`` to the table; a rerun appends its rows again."""
    writer = balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replaces exactly the partitions that ``df`` holds rows for; others stay.

    Writing the same rows again leaves the table unchanged. A write that is cut off may
    leave some of these partitions missing until it is repeated, so ``df`` must not
    depend on them.
    """
    writer = balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with open_files(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def clear_partitions(df: DataFrame, path: str, column: str, values: Sequence) -> None:
    """Leaves no rows in the partitions of ``column`` that ``values`` name. ``df`` has the table's columns."""
    nothing = df.drop(column).limit(0).coalesce(1)
    for value in values:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def _switches(table: str) -> str:
    """Where the switches of a table's partitions are noted, begun ones and finished ones."""
    return f"{table.rstrip('/')}.switches"


SWITCH_COLUMNS = "staged string, column string, partitions array<bigint>, done boolean"


def switch_partitions(df: DataFrame, path: str, column: str, values: Sequence[int]) -> None:
    """Makes ``df`` the whole contents of the partitions of ``column`` that ``values`` name, even if
    the job is cut off on the way. ``df`` may read from ``path``; its rows all lie in those partitions.

    The rows are written beside the table and the switch is noted before the table is touched, so
    ``finish_switches`` can complete it. One job at a time may switch a table's partitions.
    """
    staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staged)
    note = df.sparkSession.createDataFrame([(staged, column, list(values), False)], SWITCH_COLUMNS)
    append_rows(note.coalesce(1), _switches(path))
    finish_switches(df.sparkSession, path)


def finish_switches(spark: SparkSession, path: str) -> int:
    """Completes the switches of partitions that were begun on the table and not finished; returns
    how many. Repeating one that was nearly done does no harm."""
    if not table_exists(spark, _switches(path)):
        return 0
    notes = spark.read.schema(SWITCH_COLUMNS).parquet(_switches(path))
    open_ones = notes.groupBy("staged", "column", "partitions").agg(F.max("done").alias("done")).where("NOT done").drop("done").collect()
    for staged, column, partitions in open_ones:
        rows = spark.read.parquet(staged)
        replace_partitions(rows, path, [column])
        filled = {row[0] for row in rows.select(column).distinct().collect()}
        clear_partitions(rows, path, column, sorted(set(partitions) - filled))
        append_rows(spark.createDataFrame([(staged, column, partitions, True)], SWITCH_COLUMNS).coalesce(1), _switches(path))
    return len(open_ones)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def staged(df: DataFrame) -> DataFrame:
    """``df``, written to the shared work folder and read again, so that later steps don't repeat its work."""
    path = new_table_path(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Adds ``bucket``: a stable hash bucket of ``key`` used to partition keyed tables."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))
