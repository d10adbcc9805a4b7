"""Structured Streaming jobs over keypress logs that arrive as finished files.

A source is a folder (or glob) that finished capture files are moved into,
in the keypress log layout (session_file, line_no, line) as Parquet. A file
is read once, when it appears, so only
finished files may be moved in; a file still being appended to would be
missed after its first read.

Every job keeps its progress in a checkpoint folder. Restarting a stopped
job from the same checkpoint neither loses nor repeats a file: file sinks
commit each micro-batch once, and ``foreachBatch`` sinks write each batch
to a folder named by its batch id, so a replayed batch overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens import schemas
from typelens.defaults import CLEANED_DROP, FOLLOWUP_US
from typelens.functions.time import hour_start_us
from typelens.operators.events import keypress_events
from typelens.operators.sequence import quick_pairs
from typelens.sources.keypress_log import parse_lines, read_keypress_log

DAY_US = 86_400_000_000

_KEPT_EVENTS = "session string, line_no long, event_us long, normalized_name string, type string, day long"
_DAY_PAIRS = ("session string, day long, name string, following_name string, type string, following_type string, "
              "count long, batch long")


def read_log_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of keypress log rows (session_file, line_no, line) from the
    Parquet files arriving at ``source``, with the declared schema."""
    reader = spark.readStream.schema(schemas.KEYPRESS_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_keypress_stream(log_stream: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True):
    """Append every arriving row, parsed, to the Parquet table ``out``.

    Columns as in ``read_keypress_log``: session, line_no, time, name and
    corrupt_record for malformed lines. The file sink and its checkpoint
    commit each micro-batch exactly once, so a restart adds no duplicates.
    """
    rows = read_keypress_log(log_stream)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, available_now)


def quarantine_corrupt_stream(log_stream: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True):
    """Append malformed lines (session, line_no, line) to the table ``out``."""
    bad = (parse_lines(log_stream).where(F.col("corrupt"))
           .select(F.col("session_file").alias("session"), "line_no", "line"))
    writer = (bad.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, available_now)


def _versioned_writer(out: str, finish=None):
    """A foreachBatch function writing each batch's result to out/batch=<id>.

    A replayed batch overwrites its own folder. ``finish`` turns the batch
    DataFrame into the rows to store.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        rows.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
    return write


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed snapshot written by ``_versioned_writer``."""
    snapshots = spark.read.parquet(out)
    latest = snapshots.agg(F.max("batch").alias("batch"))
    return snapshots.join(latest, "batch").drop("batch")


def stream_key_counts(log_stream: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True):
    """Running presses per normalized key, one snapshot per micro-batch.

    The counts live in the streaming state store (one row per distinct key),
    checkpointed with the offsets, so a restart neither loses nor repeats a
    file. Each batch writes the complete table, which is as small as the key
    vocabulary.
    """
    counts = (keypress_events(log_stream).groupBy("normalized_name", "type")
              .agg(F.count(F.lit(1)).alias("count")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_writer(out)))
    return _run(writer, available_now)


def stream_hourly_activity(log_stream: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True):
    """Running keypresses and distinct sessions per UTC hour.

    The state holds one count per (hour, session), so a row that arrives
    late for an old hour still updates it; no watermark drops it. Each
    batch folds that state into one row per hour.
    """
    per = (keypress_events(log_stream).where(F.col("event_us").isNotNull())
           .groupBy(hour_start_us(F.col("event_us")).alias("hour_us"), "session")
           .agg(F.count(F.lit(1)).alias("n")))

    def fold(batch: DataFrame) -> DataFrame:
        return batch.groupBy("hour_us").agg(
            F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_sessions"))

    writer = (per.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_writer(out, fold)))
    return _run(writer, available_now)


def stream_cleaned_bigram_counts(log_stream: DataFrame, out: str, checkpoint: str,
                                 available_now: bool = True, drop=CLEANED_DROP,
                                 followup_us: int = FOLLOWUP_US):
    """Running quick-pair counts ignoring SHIFT, exact whatever the arrival order.

    A pair joins two events of one session under a second apart, which may
    arrive in different batches, so pairs are recounted from stored events.
    The timeline of a session is cut into UTC days. Each batch

    1. appends its kept events (timed, not SHIFT, not null) to
       ``out/events/batch=<id>``;
    2. recounts the pairs owned by every (session, day) it touched, plus the
       day before each (a new first event of a day can be the successor of
       the previous day's last event). A day owns the pairs whose first
       event lies in it; the successor of its last event is the first
       event of the following day, since a later one is over a second away;
    3. writes those per-day counts to ``out/day_pairs/batch=<id>``.

    The result is, per (session, day), the counts of the newest batch that
    recounted it, summed per pair (see ``read_cleaned_bigram_counts``).
    Stored events are partitioned by day, and a batch reads only the days it
    touched and the day after each, so a session that runs for months is
    recounted a day at a time.
    """
    spark = log_stream.sparkSession
    events_dir = os.path.join(out, "events")
    pairs_dir = os.path.join(out, "day_pairs")
    kept = (keypress_events(log_stream)
            .where(F.col("event_us").isNotNull() & F.col("normalized_name").isNotNull()
                   & ~F.col("normalized_name").isin(list(drop)))
            .select("session", "line_no", "event_us", "normalized_name", "type",
                    F.floor(F.col("event_us") / F.lit(DAY_US)).cast("long").alias("day")))

    def process(batch: DataFrame, batch_id: int) -> None:
        this_batch = os.path.join(events_dir, f"batch={batch_id}")
        batch.write.mode("overwrite").partitionBy("day").parquet(this_batch)
        # A new event can follow the last one of the day before.
        touched = (spark.read.schema(_KEPT_EVENTS).parquet(this_batch).select("session", "day").distinct()
                   .select("session", F.explode(F.array(F.col("day"), F.col("day") - 1)).alias("day"))
                   .distinct())
        # A successor under a second away lies in the same day or the next.
        needed = touched.select("session", F.explode(F.array(F.col("day"), F.col("day") + 1))
                                .alias("day")).distinct()
        days = [row.day for row in needed.select("day").distinct().collect()]
        stored = (spark.read.schema(f"{_KEPT_EVENTS}, batch long").parquet(events_dir)
                  .where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
                  .join(needed, ["session", "day"], "left_semi"))
        linked = (quick_pairs(stored, followup_us)
                  .withColumn("day", F.floor(F.col("event_us") / F.lit(DAY_US)).cast("long"))
                  .join(touched, ["session", "day"], "left_semi"))
        counted = (linked.groupBy("session", "day", "name", "following_name", "type", "following_type")
                   .agg(F.count(F.lit(1)).alias("count")))
        # A day recounted to no pairs still gets a row, so that an older
        # count of the day is superseded.
        marker = touched.select("session", "day", F.lit(None).cast("string").alias("name"),
                                F.lit(None).cast("string").alias("following_name"),
                                F.lit(None).cast("string").alias("type"),
                                F.lit(None).cast("string").alias("following_type"),
                                F.lit(0).cast("long").alias("count"))
        (counted.unionByName(marker).write.mode("overwrite")
         .parquet(os.path.join(pairs_dir, f"batch={batch_id}")))

    writer = (kept.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(process))
    return _run(writer, available_now)


def read_cleaned_bigram_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current pair counts of ``stream_cleaned_bigram_counts`` stored at ``out``.

    Per (session, day) the newest batch's counts win; they are then summed
    per pair.
    """
    day_pairs = spark.read.schema(_DAY_PAIRS).parquet(os.path.join(out, "day_pairs"))
    newest = day_pairs.groupBy("session", "day").agg(F.max("batch").alias("batch"))
    current = day_pairs.join(newest, ["session", "day", "batch"]).where(F.col("count") > 0)
    return (current.groupBy("name", "following_name", "type", "following_type")
            .agg(F.sum("count").cast("long").alias("count")))
