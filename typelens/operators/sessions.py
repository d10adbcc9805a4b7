"""Session-level and time-level views of the log: summaries, clock faults,
hourly activity, gap quantiles and manifest reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typelens.functions.time import hour_start_us
from typelens.operators.sequence import with_quick_successor

# Lines per block when scanning a session in line order; a session spans
# many blocks, so no single task holds a whole long session.
LINE_BLOCK = 65_536


def session_summary(events: DataFrame, sessions: DataFrame, block: int = LINE_BLOCK) -> DataFrame:
    """session, n_events, n_corrupt, first_us, last_us, n_pairs, listed for
    every session of the log or the manifest.

    Counts, time range and quick pairs come from one pass over the events:
    each (session, slice) group, and each block of untimed lines, is reduced
    where the pair window left it, and one row per group is then summed per
    session.
    """
    flagged = with_quick_successor(events, extra=("corrupt",), untimed_block=block)
    per_group = flagged.groupBy("session", "_slice", "_ublock").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("corrupt"), 1)).alias("n_corrupt"),
        F.min("event_us").alias("first_us"), F.max("event_us").alias("last_us"),
        F.count(F.when(F.col("quick_next"), 1)).alias("n_pairs"))
    ev = per_group.groupBy("session").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_corrupt").alias("n_corrupt"),
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.sum("n_pairs").alias("n_pairs"))
    listed = sessions.select(F.col("session_file").alias("session")).distinct() \
        .withColumn("listed", F.lit(True))
    out = ev.join(listed, "session", "full")
    return out.select(
        "session",
        F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("n_corrupt", F.lit(0)).cast("long").alias("n_corrupt"),
        "first_us", "last_us",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("listed", F.lit(False)).alias("listed"))


def out_of_order_sessions(events: DataFrame, block: int = LINE_BLOCK, tasks: int | None = None) -> DataFrame:
    """session, n_back, max_back_us for sessions whose clock went backwards.

    A step back is a line whose event_us is below the greatest event_us of
    earlier lines. The running maximum is computed per block of lines, and
    the maximum of all earlier blocks comes from a small per-block table.

    The lines are shuffled explicitly on (session, block), to ``tasks`` tasks if
    given. A repeated line follows its copy there and is not counted again.
    """
    # The log's file name and line number are always filled; stating it here
    # keeps both uses of the lines the same plan.
    filled = F.col("event_us").isNotNull() & F.col("session").isNotNull() & F.col("line_no").isNotNull()
    lines = (events.where(filled)
             .select("session", "line_no", "event_us",
                     F.floor(F.col("line_no") / F.lit(block)).cast("long").alias("_block"))
             .repartition(*([tasks] if tasks else []), "session", "_block"))
    block_max = lines.groupBy("session", "_block").agg(F.max("event_us").alias("_bmax"))
    before = Window.partitionBy("session").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("session", "_block", F.max("_bmax").over(before).alias("_prior"))
    in_block = Window.partitionBy("session", "_block").orderBy("line_no", "event_us")
    at = F.struct("line_no", "event_us")
    running = lines.select("*", F.max("event_us").over(in_block.rowsBetween(Window.unboundedPreceding, -1)).alias("_run"),
                           F.lag(at).over(in_block).eqNullSafe(at).alias("_again")).where("NOT _again")
    joined = running.join(prefix, ["session", "_block"], "left")
    prev_max = F.greatest(F.col("_run"), F.col("_prior"))
    shortfall = prev_max - F.col("event_us")
    steps = joined.where(shortfall > 0).select("session", shortfall.alias("back"))
    return steps.groupBy("session").agg(
        F.count(F.lit(1)).alias("n_back"), F.max("back").alias("max_back_us"))


def hourly_keypress_activity(events: DataFrame) -> DataFrame:
    """hour_us, n_events, n_sessions over timed events, by UTC hour."""
    per = (events.where(F.col("event_us").isNotNull())
           .groupBy(hour_start_us(F.col("event_us")).alias("hour_us"), "session")
           .agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("hour_us").agg(
        F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_sessions"))


def bigram_gap_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """name, following_name, n, p50_us, p90_us: exact pair count and
    approximate median and 90th percentile gap (rank error at most n/accuracy)."""
    q = F.percentile_approx("gap_us", [0.5, 0.9], accuracy)
    agg = pairs.groupBy("name", "following_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("name", "following_name", "n",
                      F.get(F.col("_q"), 0).cast("long").alias("p50_us"),
                      F.get(F.col("_q"), 1).cast("long").alias("p90_us"))


def manifest_reconciliation(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """session, problem, n_lines for files present in only one of the log
    (unlisted_file) and the manifest (empty_session)."""
    in_log = log.groupBy(F.col("session_file").alias("session")).agg(
        F.count(F.lit(1)).alias("n_lines"))
    listed = sessions.select(F.col("session_file").alias("session")).distinct() \
        .withColumn("_listed", F.lit(True))
    both = in_log.join(listed, "session", "full")
    return (both.where(F.col("n_lines").isNull() | F.col("_listed").isNull())
            .select("session",
                    F.when(F.col("_listed").isNull(), "unlisted_file").otherwise("empty_session")
                    .alias("problem"),
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")))
