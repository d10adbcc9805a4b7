"""Firmware keymap documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.functions.keymap_text import flatten_lines


def read_keymaps(keymaps: DataFrame) -> DataFrame:
    """keymap_id, layout_id and ``flat``: every line stripped, joined with no separator."""
    return keymaps.select("keymap_id", "layout_id", flatten_lines(F.col("text")).alias("flat"))


def read_keymap_files(spark: SparkSession, path: str, layout_id: int | None = None) -> DataFrame:
    """Read keymap files whole, one row per file, as a keymaps table."""
    docs = spark.read.text(path, wholetext=True)
    return docs.select(
        F.col("_metadata.file_path").alias("keymap_id"),
        F.lit(layout_id).cast("long").alias("layout_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("text"))
