"""Standing key counts, updated by merging batches of newly arrived sessions.

The state lives in one folder as versions, ``version=<n>-<id>/``. A version holds
the whole count table (rows of kind ``count``) and the ledger of merged
sessions (rows of kind ``session``), written by one Spark job. It counts once
Spark has marked it as complete; what an interrupted merge leaves is ignored. A merge reads the newest version,
leaves out sessions the ledger already has, adds the counts of the rest and
writes the next version. Merging a batch again, or a batch that overlaps an
earlier one, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typelens.operators.events import keypress_events
from typelens.operators.frequency import key_counts

STATE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("normalized_name", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
    T.StructField("session", T.StringType(), True),
])


def _latest(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """(version number or -1, rows of the newest complete version)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir.rstrip('/')}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [file.getPath().getParent() for file in files or ()]
    if not folders:
        return -1, spark.createDataFrame([], STATE_SCHEMA)
    number, path = max((int(f.getName()[len("version="):].split("-")[0]), f.toString()) for f in folders)
    return number, spark.read.schema(STATE_SCHEMA).parquet(path)


def current_key_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """normalized_name, type, count of the newest version."""
    _, rows = _latest(spark, state_dir)
    return rows.where(F.col("kind") == "count").select("normalized_name", "type", "count")


def merge_key_counts(batch_log: DataFrame, state_dir: str) -> int:
    """Upsert the key counts of the sessions in ``batch_log`` (rows of the
    keypress log, whole sessions only) into the standing table at
    ``state_dir``. Returns the version now current."""
    spark = batch_log.sparkSession
    version, rows = _latest(spark, state_dir)
    ledger = rows.where(F.col("kind") == "session").select("session")
    batch_sessions = batch_log.select(F.col("session_file").alias("session")).distinct()
    new_sessions = batch_sessions.join(ledger, "session", "left_anti")
    if new_sessions.isEmpty():
        return version
    fresh = batch_log.join(new_sessions.withColumnRenamed("session", "session_file"),
                           "session_file", "left_semi")
    added = key_counts(keypress_events(fresh)).select(
        "normalized_name", F.col("type").alias("t_new"), F.col("count").alias("c_new"))
    old = rows.where(F.col("kind") == "count").select("normalized_name", "type", "count")
    merged = (old.join(added, old["normalized_name"].eqNullSafe(added["normalized_name"]), "full")
              .select(F.coalesce(old["normalized_name"], added["normalized_name"]).alias("normalized_name"),
                      F.coalesce(old["type"], added["t_new"]).alias("type"),
                      (F.coalesce(old["count"], F.lit(0)) + F.coalesce(added["c_new"], F.lit(0)))
                      .cast("long").alias("count")))
    count_rows = merged.select(F.lit("count").alias("kind"), "normalized_name", "type", "count",
                               F.lit(None).cast("string").alias("session"))
    ledger_rows = ledger.unionByName(new_sessions).select(
        F.lit("session").alias("kind"), F.lit(None).cast("string").alias("normalized_name"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("long").alias("count"), "session")
    nxt = version + 1
    (count_rows.unionByName(ledger_rows).write.mode("errorifexists")
     .parquet(f"{state_dir.rstrip('/')}/version={nxt}-{uuid.uuid4().hex[:12]}"))
    return nxt
