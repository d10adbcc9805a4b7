"""Per-typist statistics: events are linked to typists through the manifest.

Every statistic is first reduced per session (a partial aggregate that
cannot be skewed by one long session), then joined to the manifest, which
is one row per session, and reduced again per typist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typelens.functions.time import DAY_US, HOUR_US, MINUTE_US
from typelens.operators.ranking import rank_within


def session_typists(sessions: DataFrame) -> DataFrame:
    """session, typist_id of listed sessions that name a typist."""
    return (sessions.where(F.col("typist_id").isNotNull())
            .select(F.col("session_file").alias("session"), "typist_id"))


def typist_key_counts(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """typist_id, normalized_name, type, count over each typist's sessions."""
    per_session = (events.groupBy("session", "normalized_name", "type")
                   .agg(F.count(F.lit(1)).alias("n")))
    linked = per_session.join(session_typists(sessions), "session")
    return (linked.groupBy("typist_id", "normalized_name", "type")
            .agg(F.sum("n").cast("long").alias("count")))


def typist_local_hours(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """typist_id, local_hour, n_events, n_days: events per hour of the typist's own
    day, and on how many local days that hour had any.

    The name of a capture file ends in the machine's UTC offset (``-05.00.json``
    is five hours behind), which holds for the whole session; sessions
    without it are left out. All arithmetic is on epoch microseconds, so the time
    zone of the Spark session plays no part.
    """
    ending = r"([+-])([0-9]{2})\.([0-9]{2})\.json\z"
    minutes = F.regexp_extract("session", ending, 2).cast("long") * 60 + F.regexp_extract("session", ending, 3).cast("long")
    offset_us = F.when(F.regexp_extract("session", ending, 1) == "-", -minutes).otherwise(minutes) * F.lit(MINUTE_US)
    zones = session_typists(sessions).where(F.col("session").rlike(ending)).withColumn("offset_us", offset_us)
    # Offsets are whole minutes, so minutes since the epoch are enough to count before the join.
    per_minute = (events.where(F.col("event_us").isNotNull())
                  .select("session", (F.col("event_us") - F.pmod("event_us", F.lit(MINUTE_US))).alias("minute_us"))
                  .groupBy("session", "minute_us").agg(F.count(F.lit(1)).alias("n")))
    since_midnight = F.pmod("minute_us", F.lit(DAY_US)) + F.col("offset_us")
    day = F.expr(f"(minute_us - pmod(minute_us, {DAY_US})) div {DAY_US}") + F.floor(since_midnight / F.lit(DAY_US))
    per_day = (per_minute.join(zones, "session")
               .groupBy("typist_id", F.expr(f"int(pmod(pmod(minute_us, {DAY_US}) + offset_us, {DAY_US}) div {HOUR_US})").alias("local_hour"),
                        day.alias("_day"))
               .agg(F.sum("n").alias("n")))
    return per_day.groupBy("typist_id", "local_hour").agg(
        F.sum("n").cast("long").alias("n_events"), F.count(F.lit(1)).alias("n_days"))


def typing_speed_per_typist(pairs: DataFrame, sessions: DataFrame) -> DataFrame:
    """typist_id, n_pairs, mean_gap_ms from the gaps of the typist's quick pairs."""
    per_session = pairs.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gap_us").alias("gap_sum"))
    linked = per_session.join(session_typists(sessions), "session")
    agg = linked.groupBy("typist_id").agg(
        F.sum("n").cast("long").alias("n_pairs"), F.sum("gap_sum").alias("gap_sum"))
    return agg.select("typist_id", "n_pairs",
                      (F.col("gap_sum").cast("double") / F.col("n_pairs") / F.lit(1000.0)).alias("mean_gap_ms"))


def typist_pair_counts(pairs: DataFrame, sessions: DataFrame) -> DataFrame:
    """typist_id, name, following_name, count of (cleaned) quick pairs per typist."""
    per_session = pairs.groupBy("session", "name", "following_name").agg(F.count(F.lit(1)).alias("n"))
    linked = per_session.join(session_typists(sessions), "session")
    return (linked.groupBy("typist_id", "name", "following_name")
            .agg(F.sum("n").cast("long").alias("count")))


def top_bigrams_per_typist(typist_pairs: DataFrame, top: int = 10) -> DataFrame:
    """typist_id, rank, name, following_name, count: each typist's ``top`` most
    frequent pairs, ties by name then following_name (nulls first)."""
    ranked = rank_within(typist_pairs, ["typist_id"],
                         [F.col("count").desc(), F.col("name").asc_nulls_first(),
                          F.col("following_name").asc_nulls_first()])
    return (ranked.where(F.col("rank") <= top)
            .select("typist_id", F.col("rank").cast("int").alias("rank"), "name", "following_name", "count"))


def approx_distinct_bigrams_per_typist(typist_pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """typist_id, n_distinct: HyperLogLog++ estimate of distinct pairs (a null
    name counts as a value) with relative standard deviation ``rsd``."""
    key = F.struct(F.col("name"), F.col("following_name"))
    return typist_pairs.groupBy("typist_id").agg(
        F.approx_count_distinct(key, rsd).cast("long").alias("n_distinct"))


def session_typing_bursts(bursts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Burst length and pace per typist.

    A burst is a run of at least two presses linked by quick gaps; presses
    with no quick neighbour are counted as lone presses. Columns: typist_id,
    n_bursts, burst_presses, lone_presses, mean_burst_presses,
    median_burst_presses (the lower median), max_burst_presses,
    mean_burst_seconds and presses_per_second, the pace inside bursts (gaps
    per second of burst time; null when all bursts last zero time). A typist
    with lone presses only has zero bursts and nulls for the burst figures.

    Bursts are reduced to a histogram of burst lengths per session before
    the manifest join, and per typist afterwards; the median is read off
    that histogram, which holds one row per distinct burst length.
    """
    per_session = bursts.groupBy("session", "presses").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("end_us") - F.col("start_us")).alias("span_us"))
    hist = (per_session.join(session_typists(sessions), "session")
            .groupBy("typist_id", "presses")
            .agg(F.sum("n").alias("n"), F.sum("span_us").alias("span_us")))
    in_burst = F.col("presses") >= F.lit(2)
    totals = hist.groupBy("typist_id").agg(
        F.sum(F.when(in_burst, F.col("n"))).alias("n_bursts"),
        F.sum(F.when(in_burst, F.col("n") * F.col("presses"))).alias("burst_presses"),
        F.sum(F.when(~in_burst, F.col("n"))).alias("lone_presses"),
        F.max(F.when(in_burst, F.col("presses"))).alias("max_burst_presses"),
        F.sum(F.when(in_burst, F.col("span_us"))).alias("span_us"))

    by_length = Window.partitionBy("typist_id").orderBy("presses")
    ranked = (hist.where(in_burst)
              .withColumn("_upto", F.sum("n").over(
                  by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_total", F.sum("n").over(Window.partitionBy("typist_id"))))
    median = (ranked.where(F.col("_upto") * 2 >= F.col("_total"))
              .groupBy("typist_id").agg(F.min("presses").alias("median_burst_presses")))

    n_bursts = F.coalesce(F.col("n_bursts"), F.lit(0)).cast("long")
    burst_presses = F.coalesce(F.col("burst_presses"), F.lit(0)).cast("long")
    span_s = F.col("span_us").cast("double") / F.lit(1_000_000.0)
    return (totals.join(median, "typist_id", "left")
            .select("typist_id", n_bursts.alias("n_bursts"), burst_presses.alias("burst_presses"),
                    F.coalesce(F.col("lone_presses"), F.lit(0)).cast("long").alias("lone_presses"),
                    F.try_divide(burst_presses, n_bursts).alias("mean_burst_presses"),
                    F.col("median_burst_presses").cast("long").alias("median_burst_presses"),
                    F.col("max_burst_presses").cast("long").alias("max_burst_presses"),
                    F.try_divide(span_s, n_bursts).alias("mean_burst_seconds"),
                    F.when(F.col("span_us") > 0, (burst_presses - n_bursts) / span_s)
                    .alias("presses_per_second")))
