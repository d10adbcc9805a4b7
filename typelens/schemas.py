"""Declared schemas of the input tables and of parsed log lines."""

from pyspark.sql import types as T

KEYPRESS_LOG = T.StructType([
    T.StructField("session_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# Members of one logged JSON line that the analyses use; others are ignored.
LOG_RECORD = T.StructType([
    T.StructField("time", T.DoubleType(), True),
    T.StructField("name", T.StringType(), True),
])

CAPTURE_SESSIONS = T.StructType([
    T.StructField("session_file", T.StringType(), False),
    T.StructField("typist_id", T.LongType(), True),
    T.StructField("layout_id", T.LongType(), True),
    T.StructField("keymap_id", T.StringType(), True),
    T.StructField("host", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), False),
])

FINGER = T.StructType([
    T.StructField("home_key", T.StringType(), True),
    T.StructField("move_effort", T.IntegerType(), True),
    T.StructField("press_effort", T.IntegerType(), True),
    T.StructField("hand", T.IntegerType(), True),
])

LAYOUTS = T.StructType([
    T.StructField("layout_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("key_rows", T.ArrayType(T.StringType(), True), True),
    T.StructField("fingers", T.ArrayType(FINGER, True), True),
    T.StructField("created_at", T.TimestampType(), False),
])

KEYMAPS = T.StructType([
    T.StructField("keymap_id", T.StringType(), False),
    T.StructField("layout_id", T.LongType(), True),
    T.StructField("path", T.StringType(), False),
    T.StructField("text", T.StringType(), False),
])

BIGRAM_EXPORTS = T.StructType([
    T.StructField("export_file", T.StringType(), False),
    T.StructField("row_index", T.LongType(), True),
    T.StructField("bigram", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("following_type", T.StringType(), False),
    T.StructField("count", T.LongType(), True),
])

# Exported count CSV files as written by the report jobs.
BIGRAM_COUNTS_CSV = T.StructType([
    T.StructField("bigram", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("following_type", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
])

KEY_COUNTS_CSV = T.StructType([
    T.StructField("normalized_name", T.StringType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
])

COMBOS_CSV = T.StructType([
    T.StructField("kp1", T.StringType(), True),
    T.StructField("kp2", T.StringType(), True),
    T.StructField("effort1", T.IntegerType(), True),
    T.StructField("effort2", T.IntegerType(), True),
    T.StructField("home_finger1", T.StringType(), True),
    T.StructField("home_finger2", T.StringType(), True),
    T.StructField("effort_score", T.IntegerType(), True),
])
