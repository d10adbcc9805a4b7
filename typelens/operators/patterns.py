"""Patterns over several keys in a row: corrected mistakes and recurring sequences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.defaults import FOLLOWUP_US, SEQUENCE_SLICE_US
from typelens.operators.events import drop_keys
from typelens.operators.sequence import quick_runs
from typelens.session import saved

ERASE = "BACKSPACE"


def key_confusions(events: DataFrame, followup_us: int = FOLLOWUP_US, slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """typed, intended, count: keys struck by mistake, taken back at once and replaced.

    A correction is a key, BACKSPACE and another key in direct, quick succession, SHIFT
    left aside. With more than one BACKSPACE in a row it is not clear which key was wrong.
    """
    typed, erased, intended = (F.col("names")[k] for k in range(3))
    corrections = quick_runs(drop_keys(events), 3, followup_us, slice_us).where(
        (erased == ERASE) & (typed != ERASE) & (intended != ERASE) & (typed != intended))
    return corrections.groupBy(typed.alias("typed"), intended.alias("intended")).agg(F.count(F.lit(1)).alias("count"))


def _recurring(places: DataFrame, least: int, *about: str) -> DataFrame:
    """run, the columns ``about`` it, n_sessions and count of the runs that ``least`` sessions have."""
    same = [F.first(c).alias(c) for c in about]
    per_session = places.groupBy("run", "session").agg(*same, F.count(F.lit(1)).alias("n"))
    return per_session.groupBy("run").agg(*same, F.count(F.lit(1)).alias("n_sessions"), F.sum("n").cast("long").alias("count")).where(
        F.col("n_sessions") >= least)


def frequent_sequences(events: DataFrame, sessions: int, share: float = 0.1, followup_us: int = FOLLOWUP_US,
                       slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Runs of three and more keys that occur in two sessions and in the ``share`` of all ``sessions`` at least.

    Columns: keys (in typed order), length, n_sessions, count (overlapping occurrences included).

    Every part of a frequent sequence is frequent. So each length is built from the places of the frequent
    sequences one key shorter: a place goes on if the next event of its session is one too. The tables
    shrink with every length, and sequences end when no place is left.
    """
    least = max(2, -(-sessions * round(share * 1000) // 1000))
    places = saved(quick_runs(drop_keys(events), 3, followup_us, slice_us).select(
        "session", "first", "second", F.xxhash64("names").alias("run"), F.col("names").alias("keys")), "key-runs")
    often = saved(_recurring(places, least, "keys"), "key-runs")
    found = []
    while True:
        found.append(often.select("keys", F.size("keys").alias("length"), "n_sessions", "count"))
        if often.isEmpty():
            return reduce(DataFrame.unionByName, found)
        kept = places.join(often.select("run"), "run", "left_semi").select("session", "first", "second", F.col("run").alias("begin"))
        after = kept.select("session", F.col("first").alias("second"), F.col("begin").alias("end"))
        places = saved(kept.join(after, ["session", "second"]).select(
            "session", "first", "second", F.xxhash64("begin", "end").alias("run"), "begin", "end"), "key-runs")
        # A sequence is named by its two parts; only those that recur get their keys.
        parts = often.select("run", "keys")
        often = saved(_recurring(places, least, "begin", "end").join(parts.toDF("begin", "_keys"), "begin")
                      .join(parts.toDF("end", "_end_keys"), "end")
                      .select("run", F.concat("_keys", F.slice("_end_keys", -1, 1)).alias("keys"), "n_sessions", "count"), "key-runs")
