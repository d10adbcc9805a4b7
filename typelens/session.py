"""Session construction and the shared working folder."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC so timestamps never depend on the
# machine, adaptive execution for runtime re-planning (partition coalescing,
# broadcast conversion from measured sizes, skewed-partition splitting).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


# Rows of a shuffled log that one task holds. Up to DIRECT_TASKS tasks are written straight
# to files; beyond that the writing side sorts in memory, so tasks grow to MOST_ROWS first.
FEW_ROWS, MOST_ROWS, DIRECT_TASKS = 250_000, 2_000_000, 200


def tasks_for(rows: int) -> int:
    """Number of tasks to deal ``rows`` to, so that the memory of one does not grow with the table.

    Left to itself, Spark joins tasks by the compressed size of their data, and a log compresses so
    well that a few megabytes become gigabytes in memory.
    """
    return max(1, min(DIRECT_TASKS, math.ceil(rows / FEW_ROWS)), math.ceil(rows / MOST_ROWS))


def build_session(app_name: str = "typelens", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def open_side_by_side(spark: SparkSession, files: int):
    """Let a task that writes a partitioned table keep ``files`` files open, so that it need not sort its rows."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(files))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``spark.checkpoint.dir`` the context's checkpoint folder and return it.

    A cluster names a folder shared by all executors there. Only a local
    session without the setting gets a fresh folder of its own; a cluster
    session without it is an error, since a machine-local folder would be
    lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir")
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="typelens-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and report files go below it,
    so every executor can read what another one wrote.
    """
    return ensure_checkpoint_dir(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a fresh shared folder and read again: a checkpoint that is compressed by column."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
