"""Spark session settings and the shared work folder.

Jobs that must cut lineage or leave a table behind write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage
visible to every executor; a machine-local folder is only used when the session
runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing, skew
# splitting, runtime broadcast of sides measured small), zone-free timestamps and
# ANSI arithmetic.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerline") -> SparkSession:
    """A session with the settings the jobs expect (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the session is local, a fresh temporary folder is made
    and registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the work folder for one job's table."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
