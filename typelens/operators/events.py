"""Enriched keypress events: session, microsecond time, normalized name, class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.defaults import CLEANED_DROP
from typelens.functions.keys import key_class, normalize_name
from typelens.functions.time import epoch_seconds_to_us
from typelens.session import tasks_for
from typelens.sources.keypress_log import parse_lines

EVENT_COLUMNS = ("session", "line_no", "event_us", "name", "normalized_name", "type", "corrupt")


def keypress_events(log: DataFrame, *extra: str) -> DataFrame:
    """One enriched event per row of a keypress log table (repeated rows stay).

    Columns: session, line_no, event_us, name, normalized_name, type, corrupt,
    and the ``extra`` columns of the log.
    """
    parsed = parse_lines(log)
    return parsed.select(
        F.col("session_file").alias("session"),
        "line_no",
        epoch_seconds_to_us(F.col("time")).alias("event_us"),
        "name",
        normalize_name(F.col("name")).alias("normalized_name"),
        key_class(normalize_name(F.col("name"))).alias("type"),
        "corrupt", *extra)


def with_source_file(log: DataFrame) -> DataFrame:
    """session (the capture file exactly as stored), line_no, name."""
    return parse_lines(log).select(F.col("session_file").alias("session"), "line_no", "name")


def with_event_time(log: DataFrame) -> DataFrame:
    """session, line_no, event_us: epoch microseconds, rounded, UTC."""
    return parse_lines(log).select(
        F.col("session_file").alias("session"), "line_no",
        epoch_seconds_to_us(F.col("time")).alias("event_us"))


def normalize_names(log: DataFrame) -> DataFrame:
    """session, line_no, name, normalized_name (upper case, untrimmed)."""
    return parse_lines(log).select(
        F.col("session_file").alias("session"), "line_no", "name",
        normalize_name(F.col("name")).alias("normalized_name"))


def classify_keys(events: DataFrame) -> DataFrame:
    """session, line_no, normalized_name, type of enriched events."""
    return events.select("session", "line_no", "normalized_name", "type")


def with_event_id(log: DataFrame) -> DataFrame:
    """session, line_no and a unique 64-bit id increasing with line_no in a session.

    The rows are range-partitioned on (session, line_no), so one long session
    is split over several tasks, and sorted inside each partition; the
    monotonically increasing id then follows that global order. Repeated rows
    get distinct ids. The rows are counted first, to bound those of one task.
    """
    ordered = (log.select(F.col("session_file").alias("session"), "line_no")
               .repartitionByRange(tasks_for(log.count()), "session", "line_no")
               .sortWithinPartitions("session", "line_no"))
    return ordered.withColumn("id", F.monotonically_increasing_id())


def drop_keys(events: DataFrame, names=CLEANED_DROP) -> DataFrame:
    """Events without the named keys (SHIFT by default) and without null names."""
    return events.where(F.col("normalized_name").isNotNull()
                        & ~F.col("normalized_name").isin(list(names)))


def non_letter_events(events: DataFrame) -> DataFrame:
    """Events whose class is not LETTER (corrupt lines and null names included)."""
    return events.where(F.col("type") != "LETTER")


def dedup_keypresses(log: DataFrame) -> DataFrame:
    """Keypress events with lines collected twice kept once.

    Rows equal in (session_file, line_no, line) are one; hashing on all three
    spreads a long session over every reducer. The rows are counted and dealt
    out first, so no task has to tell apart more than its share of them.
    """
    line = ["session_file", "line_no", "line"]
    return keypress_events(log.repartition(tasks_for(log.count()), *line).dropDuplicates(line))
