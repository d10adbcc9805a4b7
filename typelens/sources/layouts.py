"""Keyboard layouts: grids of one-character labels plus finger models.

Every layout is validated before use; invalid ones get a status naming the
first problem found and take no part in layout operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens import schemas
from typelens.defaults import DEFAULT_FINGERS, DEFAULT_KEY_ROWS

OK = "ok"


def grid_chars(row: Column) -> Column:
    """The labels of one grid row, one per code point."""
    return F.regexp_extract_all(row, F.lit(r"(?s)."), 0)


def _status(key_rows: Column, fingers: Column) -> Column:
    labels = F.flatten(F.transform(key_rows, grid_chars))
    widths = F.transform(key_rows, lambda r: F.length(r))
    homes = F.transform(fingers, lambda f: f["home_key"])
    no_grid = (key_rows.isNull() | (F.size(key_rows) == 0)
               | F.exists(key_rows, lambda r: r.isNull() | (F.length(r) == 0)))
    ragged = F.size(F.array_distinct(widths)) > 1
    repeated = F.size(F.array_distinct(labels)) < F.size(labels)
    no_fingers = fingers.isNull() | (F.size(fingers) == 0)
    bad_finger = (F.exists(fingers, lambda f: f.isNull() | f["home_key"].isNull()
                           | f["move_effort"].isNull() | f["press_effort"].isNull()
                           | f["hand"].isNull() | ~f["hand"].isin(0, 1))
                  | (F.size(F.array_distinct(homes)) < F.size(homes)))
    not_in_grid = F.exists(fingers, lambda f: ~F.array_contains(labels, f["home_key"]))
    return (F.when(no_grid, "no_grid")
            .when(ragged, "ragged")
            .when(repeated, "repeated_label")
            .when(no_fingers, "no_fingers")
            .when(bad_finger, "bad_finger")
            .when(not_in_grid, "home_not_in_grid")
            .otherwise(OK))


def validate_layouts(layouts: DataFrame) -> DataFrame:
    """Layouts with ``status``, ``n_rows``, ``width`` and ``n_keys`` (null unless ok)."""
    status = _status(F.col("key_rows"), F.col("fingers"))
    out = layouts.withColumn("status", status)
    ok = F.col("status") == OK
    return (out
            .withColumn("n_rows", F.when(ok, F.size("key_rows")))
            .withColumn("width", F.when(ok, F.length(F.get(F.col("key_rows"), 0))))
            .withColumn("n_keys", (F.col("n_rows") * F.col("width")).cast("int")))


def load_layouts(layouts: DataFrame) -> DataFrame:
    """One row per layout: layout_id, status, n_keys."""
    return validate_layouts(layouts).select("layout_id", "status", "n_keys")


def valid_layouts(layouts: DataFrame) -> DataFrame:
    """Only the layouts whose status is ok, with their grid and fingers."""
    return (validate_layouts(layouts).where(F.col("status") == OK)
            .select("layout_id", "key_rows", "fingers", "width", "n_keys"))


def fingers_table(layouts: DataFrame) -> DataFrame:
    """Finger models of the valid layouts: layout_id, home_key, move, press, hand."""
    return (valid_layouts(layouts)
            .select("layout_id", F.inline("fingers"))
            .select("layout_id", "home_key", "move_effort", "press_effort", "hand"))


def default_layout(spark: SparkSession, layout_id: int = 0) -> DataFrame:
    """The stock 3 x 12 layout with its eight home keys, as a layouts table."""
    import datetime as _dt
    row = (layout_id, "default", list(DEFAULT_KEY_ROWS),
           [dict(home_key=k, move_effort=m, press_effort=p, hand=h) for k, m, p, h in DEFAULT_FINGERS],
           _dt.datetime(2026, 1, 1))
    return spark.createDataFrame([row], schemas.LAYOUTS)


def read_layout_files(spark: SparkSession, path: str) -> DataFrame:
    """Read layouts written as JSON lines, one layout per line."""
    return spark.read.schema(schemas.LAYOUTS).json(path)
