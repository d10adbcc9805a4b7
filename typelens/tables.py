"""Load the input tables of one data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from typelens import schemas

_SCHEMAS = {
    "keypress_log": schemas.KEYPRESS_LOG,
    "capture_sessions": schemas.CAPTURE_SESSIONS,
    "layouts": schemas.LAYOUTS,
    "keymaps": schemas.KEYMAPS,
    "bigram_exports": schemas.BIGRAM_EXPORTS,
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))
