"""Keypress logs: one JSON object per line, one capture file per session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typelens import schemas

# Put after each record with a number of its own; missing or moved if the line holds more than a record.
_RECORD_OR_END = T.StructType([*schemas.LOG_RECORD.fields, T.StructField("_end", T.LongType())])

# Strict JSON: no single quotes, no NaN or Infinity.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(log: DataFrame, line: str = "line") -> DataFrame:
    """Add ``time``, ``name`` and ``corrupt`` parsed from the JSON text in ``line``.

    Only the ``time`` (a number) and ``name`` (a string) members are read;
    ``\\u00f1`` escapes are decoded and other members are ignored. A line that
    is not exactly one JSON object (cut off mid-record, zero bytes, empty, two
    records, text or brackets after the record) is corrupt and gets null time and name.
    """
    end = F.xxhash64(line)
    rec = F.from_json(F.concat(F.lit("["), F.col(line), F.lit(',{"_end":'), end.cast("string"), F.lit("}]")),
                      T.ArrayType(_RECORD_OR_END), _PARSE_OPTIONS)
    # The parsed record comes out of a generator so that filters on the
    # parsed fields stop above it: otherwise Catalyst substitutes the parse
    # into every pushed-down predicate and each line is parsed several times.
    parsed = log.select("*", F.inline(F.array(F.struct(rec.alias("_rec")))))
    corrupt = ~F.coalesce((F.size("_rec") == 2) & F.get("_rec", 0).isNotNull() & (F.get("_rec", 1)["_end"] == end), F.lit(False))
    return (parsed
            .withColumn("corrupt", corrupt)
            .withColumn("time", F.when(~F.col("corrupt"), F.get("_rec", 0)["time"]))
            .withColumn("name", F.when(~F.col("corrupt"), F.get("_rec", 0)["name"]))
            .drop("_rec"))


def read_keypress_log(log: DataFrame, drop_corrupt: bool = False) -> DataFrame:
    """Raw events of a keypress log table: session, line_no, time, name, corrupt_record.

    Malformed lines stay as rows with null time and name and their text in
    ``corrupt_record``; with ``drop_corrupt`` they are left out, together
    with the ``corrupt_record`` column.
    """
    parsed = parse_lines(log)
    if drop_corrupt:
        return parsed.where(~F.col("corrupt")).select(
            F.col("session_file").alias("session"), "line_no", "time", "name")
    return parsed.select(
        F.col("session_file").alias("session"), "line_no", "time", "name",
        F.when(F.col("corrupt"), F.col("line")).alias("corrupt_record"))


def read_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON-lines capture files into the keypress log layout.

    ``session_file`` is the file each line came from (its session boundary).
    ``line_no`` is a read-order key: increasing along each file, not a dense
    line number.
    """
    text = spark.read.text(path)
    return text.select(
        F.col("_metadata.file_path").alias("session_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
