"""Typing bursts: runs of presses linked by quick gaps, and their report per typist."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from typelens.operators import events as ev
from typelens.operators.sequence import typing_bursts
from typelens.operators.typists import session_typing_bursts
from helpers import CAPTURE_SCHEMA, typed_log


def _brute_force_bursts(events, followup):
    """Split each session's timed events, sorted by (time, line), at slow gaps."""
    by_session = {}
    for s, line_no, t, _name in events:
        if t is not None:
            by_session.setdefault(s, []).append((t, line_no))
    bursts = []
    for s, evs in by_session.items():
        evs.sort()
        run = [evs[0][0]]
        for (a, _), (b, _) in zip(evs, evs[1:]):
            if b - a < followup:
                run.append(b)
            else:
                bursts.append((s, run[0], run[-1], len(run)))
                run = [b]
        bursts.append((s, run[0], run[-1], len(run)))
    return sorted(bursts, key=str)


def _bursts_of(df, **kwargs):
    return sorted(((r.session, r.start_us, r.end_us, r.presses)
                   for r in typing_bursts(df, **kwargs).collect()), key=str)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2"]),
                          st.integers(0, 60),
                          st.one_of(st.none(), st.integers(0, 3_000_000)),
                          st.sampled_from(["A", "SHIFT", None])),
                min_size=1, max_size=70))
def test_bursts_across_slices_equal_a_whole_session_split(spark, rows):
    seen = {}
    for s, line_no, t, name in rows:
        seen.setdefault((s, line_no), (s, line_no, t, name))
    events = [seen[k] for k in sorted(seen)]
    df = spark.createDataFrame(events, "session string, line_no long, event_us long, normalized_name string") \
        .withColumn("type", F.lit("X"))
    # Slices as narrow as the threshold: long bursts cross many slice borders.
    assert _bursts_of(df, followup_us=200_000, slice_us=200_000) == _brute_force_bursts(events, 200_000)


def test_a_burst_longer_than_many_slices_stays_whole(spark):
    # One press every 0.5 s for 10 minutes, then a pause, then two presses.
    times = [i * 500_000 for i in range(1200)] + [700_000_000, 700_900_000]
    events = [("k", i, t, "A") for i, t in enumerate(times)]
    df = spark.createDataFrame(events, "session string, line_no long, event_us long, normalized_name string") \
        .withColumn("type", F.lit("X"))
    assert _bursts_of(df) == [("k", 0, 599_500_000, 1200), ("k", 700_000_000, 700_900_000, 2)]


def test_typist_report_from_bursts(spark):
    log = typed_log(spark, {
        "a.log": [("A", 0.0), ("B", 0.5), ("C", 1.0), ("D", 5.0), ("E", 9.0), ("F", 9.25)],
        "b.log": [("A", 0.0), ("B", 0.0), ("C", 30.0)],
        "c.log": [("A", 0.0), ("B", 0.1)],
        "stray.log": [("A", 0.0), ("B", 0.2)],
        "slow.log": [("A", 0.0), ("B", 1.0), ("C", 3.0)],
    })
    started = datetime.datetime(2026, 1, 1)
    sessions = spark.createDataFrame([
        ("a.log", 1, None, None, None, started),
        ("b.log", 1, None, None, None, started),
        ("c.log", 2, None, None, None, started),
        ("stray.log", None, None, None, None, started),
        ("slow.log", 3, None, None, None, started),
    ], CAPTURE_SCHEMA)
    got = {r.typist_id: r.asDict() for r in
           session_typing_bursts(typing_bursts(ev.keypress_events(log)), sessions).collect()}
    assert set(got) == {1, 2, 3}
    # Typist 1: bursts of 3 (1.0 s), 2 (0.25 s) and 2 (0 s); lone presses D and C.
    one = got[1]
    assert (one["n_bursts"], one["burst_presses"], one["lone_presses"]) == (3, 7, 2)
    assert (one["median_burst_presses"], one["max_burst_presses"]) == (2, 3)
    assert abs(one["mean_burst_presses"] - 7 / 3) < 1e-9
    assert abs(one["mean_burst_seconds"] - 1.25 / 3) < 1e-9
    assert abs(one["presses_per_second"] - 4 / 1.25) < 1e-9
    two = got[2]
    assert (two["n_bursts"], two["burst_presses"], two["lone_presses"], two["median_burst_presses"]) == (1, 2, 0, 2)
    assert abs(two["presses_per_second"] - 1 / 0.1) < 1e-6
    # A gap of exactly the threshold is slow: typist 3 has lone presses only.
    three = got[3]
    assert (three["n_bursts"], three["burst_presses"], three["lone_presses"]) == (0, 0, 3)
    assert three["mean_burst_presses"] is None and three["median_burst_presses"] is None
    assert three["presses_per_second"] is None and three["mean_burst_seconds"] is None
