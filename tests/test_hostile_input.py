"""Input that is damaged or extreme, all made up for these tests, and work that was cut short."""

import os

from typelens import schemas
from typelens.operators import events as ev
from typelens.operators import keymaps as km
from typelens.operators.ranking import global_rank
from typelens.operators.sequence import with_following_key
from typelens.plans import jobs
from typelens.plans.incremental import current_key_counts, merge_key_counts
from typelens.sources import csv_files
from typelens.sources.keypress_log import read_keypress_log
from typelens.sources.layouts import default_layout
from typelens.streaming import keypress_streams as ks
from helpers import keypress_log, log_line, rows_of, typed_log

GOOD = '{"time": 1.5, "name": "a"}'


def test_only_a_line_of_one_json_object_is_valid(spark):
    lines = {
        GOOD: (1.5, "a", False),
        f"{GOOD} junk": (None, None, True),
        f"{GOOD}] junk": (None, None, True),
        f"{GOOD}]": (None, None, True),
        f'{GOOD},{{"_end":1}}] junk': (None, None, True),
        GOOD + GOOD: (None, None, True),
        f"{GOOD},{GOOD}": (None, None, True),
        "{'time': 1.5, 'name': 'a'}": (None, None, True),
        '{"time": NaN, "name": "a"}': (None, None, True),
        '{"time": 1e300, "name": "a"}': (1e300, "a", False),
        '{"name": "\\u00f1", "device": null, "modifiers": ["x"]}': (None, "ñ", False),
        "{}": (None, None, False),
        '{"time": 1.5, "na': (None, None, True),
        "\0\0\0": (None, None, True),
        "": (None, None, True),
        " ": (None, None, True),
    }
    log = keypress_log(spark, {"s": list(lines)})
    got = {r.line_no: (r.time, r.name, r.corrupt_record is not None) for r in read_keypress_log(log).collect()}
    assert [got[i] for i in range(len(lines))] == list(lines.values())
    times = {r.line_no: r.event_us for r in ev.with_event_time(log).collect()}
    assert times[0] == 1_500_000 and times[9] is None


def test_white_space_in_names_survives_csv(spark, scratch):
    counts = spark.createDataFrame([(" A", "OTHERS", 1), ("A", "LETTER", 2), (" ", "OTHERS", 3), ("B ", "OTHERS", 4)],
                                   "normalized_name string, type string, count long")
    ranked = global_rank(counts, ["count"])
    back = csv_files.read_key_counts_csv(spark, csv_files.write_key_counts_csv(ranked, f"{scratch}/keys"))
    assert [r.normalized_name for r in back.orderBy("rank").collect()] == [" A", "A", " ", "B "]
    path = csv_files.write_key_counts_csv(ranked.coalesce(1), f"{scratch}/indexed", index=True)
    lines = sorted(line for r in spark.read.text(path).collect() for line in [r.value] if line[0].isdigit())
    assert lines == ["0, A,OTHERS,1", "1,A,LETTER,2", "2, ,OTHERS,3", "3,B ,OTHERS,4"]


def test_carriage_return_inside_a_position_list(spark):
    text = "combos { c { key-positions = <0\r2>; bindings = <&kp\rA>; }; }; behaviors { };"
    docs = spark.createDataFrame([("k", 0, "p", text)], "keymap_id string, layout_id long, path string, text string")
    row = km.extract_combos_detail(docs, default_layout(spark, layout_id=0)).select(*km.EXTRACT_COLUMNS).first()
    assert (row.positions, row.binding, row.status) == (["0", "2"], "&kp\rA", "ok")


def test_merge_ignores_a_version_that_was_cut_short(spark, scratch):
    state = f"{scratch}/state"
    assert current_key_counts(spark, state).count() == 0
    merge_key_counts(typed_log(spark, {"s1": [("a", 0), ("b", 1)]}), state)
    os.makedirs(f"{state}/version=1-interrupted/_temporary")
    with open(f"{state}/version=1-interrupted/part-0.parquet", "w") as file:
        file.write("half a file")
    assert merge_key_counts(typed_log(spark, {"s2": [("a", 0)]}), state) == 1
    assert rows_of(current_key_counts(spark, state)) == [("A", "LETTER", 2), ("B", "LETTER", 1)]


def test_stream_passes_batches_without_usable_events(spark, scratch):
    batches = [["{cut off", log_line("shift", 10)], [log_line("t", 10.2), log_line("h", 10.5)], ["{cut off"]]
    for i, lines in enumerate(batches):
        spark.createDataFrame([("s", 10 * i + k, line) for k, line in enumerate(lines)], schemas.KEYPRESS_LOG).coalesce(
            1).write.mode("append").parquet(f"{scratch}/in")
        ks.stream_cleaned_bigram_counts(ks.read_log_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ckpt")
        want = [] if i == 0 else [("T", "H", "LETTER", "LETTER", 1)]
        assert rows_of(ks.read_cleaned_bigram_counts(spark, f"{scratch}/out")) == want


def test_ingest_splits_events_from_damaged_lines_and_a_rerun_replaces_them(spark, scratch):
    for name in ("a", "b"):
        log = keypress_log(spark, {"s": [log_line(name, 1), "{cut off"]})
        events = jobs.ingest_keypress_log(log, f"{scratch}/out")
        assert rows_of(events) == [("s", 0, 1_000_000, name, name.upper(), "LETTER")]
        assert rows_of(jobs.read_quarantine(spark, f"{scratch}/out")) == [("s", 1, "{cut off")]


def test_untimed_events_are_spread_and_stay_unlinked(spark):
    rows = [("s", i * 40_000, None if i % 2 else i * 1_000_000, "A", "LETTER") for i in range(8)]
    events = spark.createDataFrame(rows, "session string, line_no long, event_us long, normalized_name string, type string")
    got = {r.line_no // 40_000: r.gap_us for r in with_following_key(events).collect()}
    assert got == {0: 2_000_000, 1: None, 2: 2_000_000, 3: None, 4: 2_000_000, 5: None, 6: None, 7: None}
