"""Sequences, corrections and key swaps compared with plain searches, on logs built by the tests."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from typelens.operators import comparison as cmp
from typelens.operators import events as ev
from typelens.operators import layout as lay
from typelens.operators import patterns as pat
from typelens.operators.sequence import followed_counts
from typelens.operators.typists import typist_local_hours
from typelens.plans import results
from typelens.sources.layouts import default_layout, fingers_table
from helpers import CAPTURE_SCHEMA, keypress_log, log_line, rows_of, typed_log

T0 = 1767225600.0


def _typing(seed, sessions=8, presses=400):
    draw = random.Random(seed)
    out = {}
    for s in range(sessions):
        t, lines = T0 + draw.random() * 59, []
        while len(lines) < presses:
            for name in draw.choice(["the", "then", ["h", "backspace", "j"], ["shift", "A"], [None], "e", ["backspace"] * 2, "abcabc"]):
                t += draw.choice([0.1, 0.3, 0.999999, 1.0, 0.0]) if draw.random() < 0.9 else 20
                lines.append(log_line(name, round(t, 6)))
        out[f"s{s}"] = lines
    return out


def _kept(log):
    """Names and times of each session, without SHIFT, repeated lines and nulls, in typed order."""
    rows = defaultdict(set)
    for e in ev.keypress_events(log).collect():
        if e.event_us is not None and e.normalized_name not in (None, "SHIFT"):
            rows[e.session].add((e.event_us, e.line_no, e.normalized_name))
    return {s: sorted(own) for s, own in rows.items()}


def _brute_sequences(log, least):
    count, sessions = Counter(), defaultdict(set)
    for session, rows in _kept(log).items():
        for i in range(len(rows)):
            for j in range(i + 1, len(rows)):
                if rows[j][0] - rows[j - 1][0] >= 1_000_000:
                    break
                if j - i >= 2:
                    keys = tuple(r[2] for r in rows[i:j + 1])
                    count[keys] += 1
                    sessions[keys].add(session)
    return sorted((keys, len(keys), len(sessions[keys]), count[keys]) for keys in count if len(sessions[keys]) >= least)


@pytest.mark.parametrize("slice_s", [2, 60])
def test_sequences_and_corrections_whatever_the_slices(spark, slice_s):
    log = keypress_log(spark, _typing(slice_s))
    log = log.unionByName(log.where("line_no % 5 = 0"))  # collected twice
    got = pat.frequent_sequences(ev.keypress_events(log), 8, share=0.4, slice_us=slice_s * 1_000_000)
    want = _brute_sequences(log, 4)
    assert max(n for _, n, _, _ in want) > 4 and sorted(map(tuple, ((tuple(r[0]), *r[1:]) for r in got.collect()))) == want
    fixed = Counter()
    for rows in _kept(log).values():
        for (t1, _, a), (t2, _, b), (t3, _, c) in zip(rows, rows[1:], rows[2:]):
            fixed[a, c] += b == "BACKSPACE" not in (a, c) and a != c and t2 - t1 < 1_000_000 and t3 - t2 < 1_000_000
    got = pat.key_confusions(ev.keypress_events(log), slice_us=slice_s * 1_000_000)
    assert {(r.typed, r.intended): r["count"] for r in got.collect()} == {k: n for k, n in fixed.items() if n}


def test_nothing_recurs_in_an_empty_log(spark):
    events = ev.keypress_events(keypress_log(spark, {"s": [log_line("a", 1)]}))
    assert pat.frequent_sequences(events, 1).count() == 0 and pat.key_confusions(events).count() == 0


def test_whole_table_sequences(spark, data_root):
    folder = os.path.join(data_root, "odd")
    log = spark.read.parquet(f"{folder}/keypress_log.parquet")
    n = log.select("session_file").distinct().count()
    want = _brute_sequences(log, max(2, -(-n // 10)))
    got = results.frequent_key_sequences(spark, folder).collect()
    assert sorted((tuple(r[0]), *r[1:]) for r in got) == want


def test_swap_changes_equal_full_scoring():
    draw = np.random.default_rng(4)
    n = 9
    typed, effort = draw.integers(0, 50, (n, n)), draw.integers(0, 30, (n, n))
    effort = effort + effort.T
    change = cmp.swap_changes(typed, effort)
    for i, j in combinations(range(n), 2):
        order = np.arange(n)
        order[[i, j]] = j, i
        assert change[i, j] == change[j, i] == (typed * effort[np.ix_(order, order)]).sum() - (typed * effort).sum()


def test_improved_layout_has_no_better_swap(spark):
    layouts = default_layout(spark, 1)
    keys, fingers = lay.layout_keys(layouts), fingers_table(layouts)
    log = typed_log(spark, {"s": [(k, i * 0.2) for i, k in enumerate("pqzpqz1pqqz4 the then" * 9)]})
    followed = followed_counts(ev.drop_keys(ev.keypress_events(log)))
    before = cmp.best_key_swaps(followed, keys, fingers).orderBy("rank").first()
    row = cmp.improved_layouts(followed, keys, fingers).first()
    assert before.effort_change < 0 < row.n_swaps and row.effort_after <= row.effort_before + before.effort_change
    assert [len(r) for r in row.key_rows] == [12] * 3 and sorted("".join(row.key_rows)) == sorted("".join(layouts.first().key_rows))
    # Positions keep their fingers, so the typing is moved instead of the labels: each key to the one now in its place.
    old, new = "".join(layouts.first().key_rows), "".join(row.key_rows)
    at = {label.upper(): old[k].upper() for k, label in enumerate(new)}
    moved = spark.createDataFrame([(at.get(r.name), at.get(r.following_name), r["count"]) for r in followed.collect()],
                                  "name string, following_name string, count long").where("name IS NOT NULL")
    again = cmp.improved_layouts(moved, keys, fingers).first()
    assert (again.n_swaps, again.effort_before, again.effort_after) == (0, row.effort_after, row.effort_after)
    idle = cmp.improved_layouts(followed.limit(0), keys, fingers).first()
    assert tuple(idle)[:4] == (1, 0, 0, 0) and idle.key_rows == layouts.first().key_rows


def test_local_hours_follow_the_offset_of_each_file(spark):
    day = 1767225600  # 2026-01-01 00:00 UTC
    names = ["a-05.00.json", "b+05.30.json", "c.json", "d+00.00.json"]
    log = keypress_log(spark, {n: [log_line("a", day), log_line("a", day + 86400), log_line("b", day + 1799.5), "{cut off"] for n in names})
    sessions = spark.createDataFrame([(n, 7 if n != names[3] else None, None, None, None, datetime(2026, 1, 1))
                                      for n in names], CAPTURE_SCHEMA)
    assert rows_of(typist_local_hours(ev.keypress_events(log), sessions)) == [(7, 5, 3, 2), (7, 19, 3, 2)]
