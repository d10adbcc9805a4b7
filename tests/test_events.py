"""Parsing, classification and quick pairs on small logs built by the tests."""

import datetime
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from typelens.operators import events as ev
from typelens.operators import frequency as fq
from typelens.operators.sequence import quick_pairs, with_following_key
from typelens.operators.sessions import out_of_order_sessions, session_summary
from typelens.sources.keypress_log import read_keypress_log
from helpers import CAPTURE_SCHEMA, keypress_log, log_line, typed_log

T0 = 1767225600.0


def test_parse_keeps_corrupt_lines_and_decodes_escapes(spark):
    log = keypress_log(spark, {"s": [
        log_line("a", T0),
        '{"event_type": "down", "scan_code": 7, "name": "n", "ti',  # cut off mid-record
        "\x00\x00\x00\x00",                                            # zero bytes
        '{"name": "\\u00f1", "time": 1767225601.5, "device": null}',
        log_line(None, T0 + 2),                                        # unknown key: no name
        log_line("A", T0 + 3, modifiers=["shift"]),
    ]})
    rows = {r.line_no: r for r in read_keypress_log(log).collect()}
    assert len(rows) == 6
    assert rows[1].time is None and rows[1].name is None and rows[1].corrupt_record.startswith("{")
    assert rows[2].corrupt_record == "\x00\x00\x00\x00"
    assert rows[3].name == "ñ" and rows[3].corrupt_record is None
    assert rows[4].name is None and rows[4].time == T0 + 2 and rows[4].corrupt_record is None
    assert read_keypress_log(log, drop_corrupt=True).count() == 4


def test_event_time_rounds_to_the_microsecond(spark):
    log = keypress_log(spark, {"s": [log_line("a", 1767226885.138353)]})
    assert ev.keypress_events(log).first().event_us == 1767226885138353


def test_classes_and_normalized_names(spark):
    names = ["a", "A", "7", ";", '"', "\\", "shift", "right shift", "tab", "backspace",
             "space", "ñ", "ß", "alt gr", " a"]
    log = keypress_log(spark, {"s": [log_line(n, T0 + i) for i, n in enumerate(names)]})
    got = {r.name: (r.normalized_name, r.type) for r in ev.keypress_events(log).collect()}
    assert got["a"] == ("A", "LETTER") and got["A"] == ("A", "LETTER")
    assert got["7"] == ("7", "NUMBER")
    assert got[";"][1] == got['"'][1] == got["\\"][1] == "SYMBOL"
    assert got["shift"] == ("SHIFT", "MODIFIER") and got["tab"] == ("TAB", "MODIFIER")
    assert got["right shift"] == ("RIGHT SHIFT", "OTHERS")
    assert got["backspace"][1] == got["space"][1] == "WHITESPACE"
    assert got["ñ"] == ("Ñ", "OTHERS") and got["ß"] == ("SS", "OTHERS")
    assert got["alt gr"][1] == "OTHERS" and got[" a"] == (" A", "OTHERS")


def test_quick_pair_threshold_and_boundaries(spark):
    log = typed_log(spark, {
        "s1": [("a", 0.0), ("b", 1.0), ("c", 1.0), ("d", 1.999999)],
        "s2": [("e", 1.5)],
    })
    pairs = {(r.name, r.following_name): r.gap_us for r in quick_pairs(ev.keypress_events(log)).collect()}
    # a->b is exactly one second: out. b->c is zero: in. Nothing crosses into s2.
    assert pairs == {("B", "C"): 0, ("C", "D"): 999999}


def test_cleaned_pairs_skip_shift_and_measure_from_the_earlier_key(spark):
    log = typed_log(spark, {"s": [("t", 0.0), ("shift", 0.6), ("H", 0.9), ("right shift", 1.0),
                                  ("e", 1.2)]})
    events = ev.keypress_events(log)
    cleaned = {(r.name, r.following_name): r["count"] for r in fq.cleaned_bigram_counts(events).collect()}
    assert cleaned == {("T", "H"): 1, ("H", "RIGHT SHIFT"): 1, ("RIGHT SHIFT", "E"): 1}
    raw = {(r.name, r.following_name) for r in fq.bigram_counts(events).collect()}
    assert ("T", "SHIFT") in raw and ("SHIFT", "H") in raw


def test_untimed_and_corrupt_lines_do_not_separate_neighbours(spark):
    log = keypress_log(spark, {"s": [log_line("a", T0), "{broken", log_line("b", T0 + 0.5),
                                     log_line("c")]})
    linked = {r.line_no: r for r in with_following_key(ev.keypress_events(log)).collect()}
    assert linked[0].following_name == "B" and linked[0].gap_us == 500000
    assert linked[1].following_us is None and linked[3].following_us is None
    assert linked[2].following_name is None


def _brute_force_links(events):
    """Next timed event per session by sorting in Python."""
    out = {}
    by_session = {}
    for e in events:
        if e[2] is not None:
            by_session.setdefault(e[0], []).append(e)
    for s, evs in by_session.items():
        evs.sort(key=lambda e: (e[2], e[1]))
        for a, b in zip(evs, evs[1:] + [None]):
            out.setdefault((s, a[1]), []).append(None if b is None else (b[2], b[3]))
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3"]),
                          st.integers(0, 40),
                          st.one_of(st.none(), st.integers(0, 5_000_000)),
                          st.sampled_from(["A", "B", "SHIFT", None])),
                min_size=1, max_size=60))
def test_sliced_links_equal_a_whole_session_sort(spark, rows):
    # Lines with the same (session, line_no) are the same line, as in a real log.
    seen = {}
    for s, line_no, t, name in rows:
        seen.setdefault((s, line_no), (s, line_no, t, name))
    events = [seen[k] for k in sorted(seen)] + [seen[k] for k in sorted(seen)][:3]
    df = spark.createDataFrame(events, "session string, line_no long, event_us long, normalized_name string") \
        .withColumn("type", F.lit("X"))
    # Tiny slices force links across slice borders and empty slices.
    got = {}
    for r in with_following_key(df, slice_us=700_000).collect():
        if r.event_us is not None:
            got.setdefault((r.session, r.line_no), []).append(
                None if r.following_us is None else (r.following_us, r.following_name))
    want = _brute_force_links(events)
    assert {k: sorted(v, key=str) for k, v in got.items()} == \
        {k: sorted(v, key=str) for k, v in want.items()}


def test_results_survive_repartitioning_and_time_zone(spark):
    random.seed(7)
    sessions = {f"s{i}": [(random.choice("abcde"), t * 0.3) for t in range(50)] for i in range(4)}
    log = typed_log(spark, sessions)
    base = sorted(fq.cleaned_bigram_counts(ev.keypress_events(log)).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        again = sorted(fq.cleaned_bigram_counts(ev.keypress_events(log.repartition(7))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert base == again
    assert sum(r["count"] for r in base) > 0


def test_key_counts_sum_to_total(spark, data_root):
    from typelens.plans import results
    folder = f"{data_root}/odd"
    total = results.total_keypresses(spark, folder).first().n
    assert results.key_counts(spark, folder).agg(F.sum("count")).first()[0] == total


def test_event_ids_are_unique_and_follow_line_order(spark, data_root):
    from typelens.plans import results
    ids = results.with_event_id(spark, f"{data_root}/odd")
    n = ids.count()
    assert ids.select("id").distinct().count() == n
    from pyspark.sql import Window
    w = Window.partitionBy("session").orderBy("line_no", "id")
    bad = ids.withColumn("prev", F.lag("id").over(w)).withColumn("prev_line", F.lag("line_no").over(w)) \
        .where((F.col("prev_line") < F.col("line_no")) & (F.col("prev") >= F.col("id")))
    assert bad.count() == 0


def test_dedup_is_idempotent(spark, data_root):
    from typelens import tables
    log = tables.load(spark, f"{data_root}/odd", "keypress_log")
    once = log.dropDuplicates(["session_file", "line_no", "line"])
    assert ev.dedup_keypresses(log).count() == once.count() == ev.dedup_keypresses(once).count()


def _brute_force_pairs(events, followup):
    pairs = []
    by_session = {}
    for e in events:
        if e[2] is not None:
            by_session.setdefault(e[0], []).append(e)
    for s, evs in by_session.items():
        evs.sort(key=lambda e: (e[2], e[1]))
        for a, b in zip(evs, evs[1:]):
            if b[2] - a[2] < followup:
                pairs.append((s, a[2], b[2], a[3], b[3]))
    return sorted(pairs, key=str)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2"]),
                          st.integers(0, 40),
                          st.one_of(st.none(), st.integers(0, 4_000_000)),
                          st.sampled_from(["A", "B", None])),
                min_size=1, max_size=60))
def test_quick_pairs_across_slices_equal_a_whole_session_sort(spark, rows):
    seen = {}
    for s, line_no, t, name in rows:
        seen.setdefault((s, line_no), (s, line_no, t, name))
    events = [seen[k] for k in sorted(seen)] + [seen[k] for k in sorted(seen)][:3]
    df = spark.createDataFrame(events, "session string, line_no long, event_us long, normalized_name string") \
        .withColumn("type", F.lit("X"))
    # Slices as narrow as the threshold: every pair may cross a slice border.
    got = sorted(((r.session, r.event_us, r.following_us, r.name, r.following_name)
                  for r in quick_pairs(df, followup_us=300_000, slice_us=300_000).collect()), key=str)
    assert got == _brute_force_pairs(events, 300_000)


def test_session_summary_counts_untimed_lines_spread_over_blocks(spark):
    # Made-up logs: cut-off and empty lines between quick and slow presses.
    log = keypress_log(spark, {
        "s": [log_line("A", T0), '{"name": "B", "ti', log_line("B", T0 + 0.5), "",
              log_line("C", T0 + 0.9), log_line(None, None), '{"na', log_line("D", T0 + 5.0),
              "\x00\x00", log_line("E", T0 + 5.2)],
        "t": ['{"cut', ""],
    })
    sessions = spark.createDataFrame(
        [("s", 1, None, None, None, datetime.datetime(2026, 1, 1)),
         ("u", 2, None, None, None, datetime.datetime(2026, 1, 1))], CAPTURE_SCHEMA)
    events = ev.keypress_events(log)
    expected = {r.session: (r.n_events, r.n_corrupt) for r in
                events.groupBy("session").agg(F.count(F.lit(1)).alias("n_events"),
                                              F.count(F.when(F.col("corrupt"), 1)).alias("n_corrupt")).collect()}
    # Blocks of two lines put the untimed lines of one session in several groups.
    got = {r.session: r for r in session_summary(events, sessions, block=2).collect()}
    assert set(got) == {"s", "t", "u"}
    s, t, u = got["s"], got["t"], got["u"]
    assert (s.n_events, s.n_corrupt) == expected["s"] and s.n_events == 10
    assert (s.first_us, s.last_us) == (int(T0 * 1e6), int((T0 + 5.2) * 1e6))
    # A-B, B-C and D-E are quick; C-D is not.
    assert s.n_pairs == 3 and s.listed
    assert (t.n_events, t.n_corrupt, t.n_pairs, t.first_us, t.listed) == (2, expected["t"][1], 0, None, False)
    assert (u.n_events, u.n_pairs, u.listed) == (0, 0, True)


def test_out_of_order_sessions_across_small_blocks_equal_a_line_scan(spark):
    rng = random.Random(7)
    rows = []
    for s in ("a", "b", "c"):
        t = 0
        for line_no in range(40):
            t += rng.randint(-3, 5)
            rows.append((s, line_no, None if rng.random() < 0.1 else t))
    rows += [("a", 5, rows[5][2])]  # a repeated line
    rows += [("c", i, i) for i in range(40, 45)]  # c: tail in order
    expected = {}
    for s in ("a", "b", "c"):
        lines = sorted({(n, t) for ss, n, t in rows if ss == s and t is not None})
        best, backs = None, []
        for _, t in lines:
            if best is not None and t < best:
                backs.append(best - t)
            best = t if best is None else max(best, t)
        if backs:
            expected[s] = (len(backs), max(backs))
    df = spark.createDataFrame(rows, "session string, line_no long, event_us long")
    got = {r.session: (r.n_back, r.max_back_us) for r in out_of_order_sessions(df, block=2).collect()}
    assert got == expected and expected
