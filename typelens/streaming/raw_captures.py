"""Take in the recorder's own capture files, JSON lines as text, as they are finished.

A recorder writes one file per session and may be moved, split and renamed on the way
here. So the session does not come from the file's name but from the folder it lies in,
``session=<path of the capture file>``, with special characters escaped as Spark does
for partitioned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens.sources.keypress_log import parse_lines
from typelens.streaming.keypress_streams import _run


def read_capture_stream(spark: SparkSession, source: str, finished: str = "*.json",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of (session, line) from the capture files arriving below ``source``.

    Lines end in LF, CR or CRLF; blank ones count. Only files whose name matches
    ``finished`` are taken in, once each, so a file still being written needs another
    ending until it is complete. A large file is read by several tasks.
    """
    reader = spark.readStream.schema("value string, session string").option("pathGlobFilter", finished)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source).select("session", F.col("value").alias("line"))


def ingest_captures(captures: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append every line of ``captures``, parsed, to the Parquet table ``out``: session, time, name, corrupt_record.

    The table and its checkpoint take each batch once. Started again from the checkpoint, the job
    goes on with the first file that is not in the table.
    """
    rows = parse_lines(captures).select("session", "time", "name", F.when(F.col("corrupt"), F.col("line")).alias("corrupt_record"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, available_now)
