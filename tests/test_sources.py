"""Readers of raw files: capture files, keymap files and layout files."""

import json
import os

from typelens.operators import events as ev
from typelens.sources.keymaps import read_keymap_files
from typelens.sources.keypress_log import read_capture_files
from typelens.sources.layouts import load_layouts, read_layout_files
from helpers import log_line


def test_capture_files_keep_their_file_and_line_order(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    for name, keys in (("one.json", "abc"), ("two.json", "de")):
        with open(f"{scratch}/logs/{name}", "w") as fh:
            for i, k in enumerate(keys):
                fh.write(log_line(k, 1767225600.0 + i) + "\n")
            fh.write('{"event_type": "do')  # a file cut off mid-record
    log = read_capture_files(spark, f"{scratch}/logs/*.json")
    events = ev.keypress_events(log).orderBy("session", "line_no").collect()
    assert len(events) == 7
    by_file = {}
    for e in events:
        by_file.setdefault(os.path.basename(e.session), []).append(e.normalized_name)
    assert by_file == {"one.json": ["A", "B", "C", None], "two.json": ["D", "E", None]}


def test_keymap_files_read_whole(spark, scratch):
    os.makedirs(f"{scratch}/km")
    with open(f"{scratch}/km/a.keymap", "w") as fh:
        fh.write("combos {\n  c { key-positions = <1 2>;\n bindings = <&kp A>; };\n};\nbehaviors {};\n")
    docs = read_keymap_files(spark, f"{scratch}/km", layout_id=0).collect()
    assert len(docs) == 1 and docs[0].layout_id == 0 and docs[0].text.count("\n") == 5


def test_layout_files_validate(spark, scratch):
    rows = [{"layout_id": 1, "name": "x", "key_rows": ["ab", "cd"],
             "fingers": [{"home_key": "a", "move_effort": 1, "press_effort": 0, "hand": 0}],
             "created_at": "2026-01-01T00:00:00Z"},
            {"layout_id": 2, "name": "y", "key_rows": ["ab", "c"], "fingers": None,
             "created_at": "2026-01-01T00:00:00Z"}]
    with open(f"{scratch}/layouts.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    got = {r.layout_id: r.status for r in load_layouts(read_layout_files(spark, f"{scratch}/layouts.json")).collect()}
    assert got == {1: "ok", 2: "ragged"}
