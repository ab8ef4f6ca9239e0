"""Spark session defaults and small helpers shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above this count are never broadcast; the join falls back to a shuffle.
BROADCAST_MAX_ROWS = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "groundhum",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage, and a missing
    setting is an error.  Only a local session (a test or a laptop run) gets
    a fresh local folder when it is unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder; jobs write their intermediate tables there")
    local = tempfile.mkdtemp(prefix="groundhum-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for intermediate tables of one run."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the checkpoint folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only after counting that it is below ``max_rows``.

    The small side is first checkpointed to the shared checkpoint folder, so
    counting it does not compute it twice and its lineage is cut.  Above the
    limit the join falls back to a shuffle join chosen by Spark.
    """
    checkpoint_dir(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
