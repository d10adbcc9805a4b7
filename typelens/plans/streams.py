"""Streaming jobs run over the keypress log table of a folder.

The table's file is the stream source: each job processes what is there
with an available-now trigger, then stops, and returns its stored result.
Each run keeps its checkpoint and output below the shared checkpoint
folder, so a run on a cluster leaves them where every executor can read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from typelens.session import new_work_dir
from typelens.streaming import keypress_streams as ks


def log_source(folder: str) -> str:
    """A glob naming exactly the keypress log table of ``folder``; a file
    stream source needs a folder or a glob, not a single file path."""
    return os.path.join(folder, "keypress_log.parque[t]")


def _dirs(spark: SparkSession, purpose: str, out: str | None):
    root = out or new_work_dir(spark, purpose)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def keypress_stream_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the log, parsed, to a durable table; returns the stored table."""
    table, ckpt = _dirs(spark, "keypress-stream-ingest", out)
    ks.ingest_keypress_stream(ks.read_log_stream(spark, log_source(folder)), table, ckpt)
    return spark.read.parquet(table)


def stream_corrupt_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Divert malformed lines to a quarantine table; returns the quarantine."""
    table, ckpt = _dirs(spark, "stream-quarantine", out)
    ks.quarantine_corrupt_stream(ks.read_log_stream(spark, log_source(folder)), table, ckpt)
    return spark.read.parquet(table)


def stream_key_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running key counts; returns the newest snapshot."""
    table, ckpt = _dirs(spark, "stream-key-counts", out)
    ks.stream_key_counts(ks.read_log_stream(spark, log_source(folder)), table, ckpt)
    return ks.read_latest(spark, table)


def stream_hourly_activity(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running keypresses per UTC hour; returns the newest snapshot."""
    table, ckpt = _dirs(spark, "stream-hourly", out)
    ks.stream_hourly_activity(ks.read_log_stream(spark, log_source(folder)), table, ckpt)
    return ks.read_latest(spark, table)


def stream_cleaned_bigram_counts(spark: SparkSession, folder: str,
                                 out: str | None = None) -> DataFrame:
    """Running quick-pair counts ignoring SHIFT; returns the current counts."""
    table, ckpt = _dirs(spark, "stream-cleaned-pairs", out)
    ks.stream_cleaned_bigram_counts(ks.read_log_stream(spark, log_source(folder)), table, ckpt)
    return ks.read_cleaned_bigram_counts(spark, table)
