"""CSV export and import of count tables and combo rankings.

Files are RFC 4180: a field holding a comma, double quote or line break is
quoted with inner quotes doubled, null is an empty field and an empty text a pair
of quotes, so keys such as ``"``, ``'``, ``,`` and ``\\`` round-trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typelens import schemas
from typelens.functions.literals import encode_pair
from typelens.operators.ranking import global_rank

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                # Without these, writing and reading trim the names.
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_WRITE_OPTIONS = _CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
# A field without quotes and content is given this value, which becomes null; no text holds U+FFFF, which is no character.
_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": "\uffff", "emptyValue": ""}

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def _writer(df: DataFrame):
    w = df.write
    for k, v in _WRITE_OPTIONS.items():
        w = w.option(k, v)
    return w


def _reader(spark: SparkSession, schema: T.StructType):
    r = spark.read.schema(schema)
    for k, v in _READ_OPTIONS.items():
        r = r.option(k, v)
    return r


def write_ranked_csv(ranked: DataFrame, columns: list[str], path: str,
                     mode: str = "errorifexists", index: bool = False) -> str:
    """Write ``columns`` of a table ranked by ``rank`` as CSV in rank order.

    The global sort range-partitions the rows, so the output is a folder of
    part files, each with a header, whose names follow the order: reading
    the parts in name order, each top to bottom, gives the rows in rank
    order. No task holds more than its range. With ``index``, each line
    starts with an unnamed column holding its position from 0 (rank - 1),
    as a pandas export does.
    """
    out = ranked.orderBy("rank")
    if not index:
        _writer(out.select(*columns)).mode(mode).csv(path)
        return path
    # The CSV writer would put the empty name of the first column in quotes.
    line = F.to_csv(F.struct((F.col("rank") - 1).cast("long").alias("_index"), *columns), _WRITE_OPTIONS)
    starts_file = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)) == 0
    header = F.when(starts_file, F.lit(",".join(["", *columns]) + "\n")).otherwise(F.lit(""))
    out.select(F.concat(header, line).alias("value")).write.mode(mode).text(path)
    return path


def write_bigram_counts_csv(ranked_counts: DataFrame, path: str,
                            mode: str = "errorifexists", index: bool = False) -> str:
    """Write pair counts (name, following_name, type, following_type, count,
    rank) with header bigram,type,following_type,count; bigram is the JSON
    array text of the two names."""
    out = ranked_counts.withColumn("bigram", encode_pair(F.col("name"), F.col("following_name")))
    return write_ranked_csv(out, ["bigram", "type", "following_type", "count"], path, mode, index)


def write_key_counts_csv(ranked_counts: DataFrame, path: str, mode: str = "errorifexists",
                         index: bool = False) -> str:
    """Write key counts with header normalized_name,type,count, rarest first; ``index`` as in ``write_ranked_csv``."""
    return write_ranked_csv(ranked_counts, ["normalized_name", "type", "count"], path, mode, index)


def _with_line_rank(df: DataFrame) -> DataFrame:
    # Multi-line CSV files are never split, so each file is read whole by one
    # task, top to bottom, and the generated id grows along its lines. Part
    # names follow the written order, so (file, id) is the line order.
    keyed = (df.withColumn("_file", F.col("_metadata.file_path"))
             .withColumn("_line", F.monotonically_increasing_id()))
    return global_rank(keyed, ["_file", "_line"]).drop("_file", "_line")


def read_bigram_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written bigram count file back with ``rank`` its line order."""
    df = _reader(spark, schemas.BIGRAM_COUNTS_CSV).csv(path)
    return _with_line_rank(df).select("rank", "bigram", "type", "following_type", "count")


def read_indexed_key_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read key counts written with an index back: row_index, normalized_name, type, count."""
    schema = T.StructType([T.StructField("row_index", T.LongType()), *schemas.KEY_COUNTS_CSV.fields])
    return _reader(spark, schema).csv(path)


def read_key_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written key count file back with ``rank`` its line order."""
    df = _reader(spark, schemas.KEY_COUNTS_CSV).csv(path)
    return _with_line_rank(df).select("normalized_name", "type", "count", "rank")


COMBO_CSV_COLUMNS = ["kp1", "kp2", "effort1", "effort2", "home_finger1", "home_finger2", "effort_score"]


def write_combos_csv(ranked: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write each layout's ranked combos as CSV under ``layout_id=<id>/``,
    seven columns in rank order, no index. One layout's combos (at most
    n(n-1)/2 for n keys) go to one task; layouts spread over all tasks."""
    out = (ranked.repartition("layout_id")
           .sortWithinPartitions("layout_id", "rank")
           .select("layout_id", *COMBO_CSV_COLUMNS))
    _writer(out).mode(mode).partitionBy("layout_id").csv(path)
    return path


def read_combos_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read per-layout combo files back with layout_id and the rank of each line."""
    schema = T.StructType(list(schemas.COMBOS_CSV.fields) + [T.StructField("layout_id", T.LongType())])
    df = _reader(spark, schema).csv(path)
    w = Window.partitionBy("layout_id").orderBy("_file", "_line")
    return (df.withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_line", F.monotonically_increasing_id())
            .withColumn("rank", F.row_number().over(w))
            .select("layout_id", "rank", *COMBO_CSV_COLUMNS))
