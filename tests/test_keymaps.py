"""Combo extraction from keymap documents written by the tests."""

import datetime

from typelens.operators import keymaps as km
from typelens.sources.keymaps import read_keymaps
from typelens.sources.layouts import default_layout
from helpers import LAYOUT_SCHEMA

DOC = (
    "﻿/ {\r\n"
    "  combos {\r\n"
    "\tcompatible = \"zmk,combos\";\r\n"
    "    combo_esc { key-positions = <13 14>; bindings = <&kp ESC>; };\n"
    "    combo_tab {\n      key-positions = <15\n 16>;\n      bindings = <&kp TAB>;\n    };\n"
    "    // combo_old { key-positions = <1 2>; bindings = <&kp A>; };\n"
    "    combo_three { key-positions = <1 2 3>; bindings = <&kp B>; };\n"
    "    combo_far { key-positions = <1 99>; bindings = <&kp C>; };\n"
    "    combo_neg { key-positions = <-1 2>; bindings = <&kp D>; };\n"
    "    combo_again { key-positions=<13 14>; bindings=<&kp TAB>; };\n"
    "    combo_rev { key-positions = <14 13>; bindings = <&kp Q>; };\n"
    "    combo_nobind { key-positions = <20 21>; };\n"
    "  };\n"
    "  behaviors { };\n"
    "};\n"
)


def _keymaps(spark, docs):
    return spark.createDataFrame(docs, "keymap_id string, layout_id long, path string, text string")


def test_flatten_strips_lines_and_keeps_bom(spark):
    flat = read_keymaps(_keymaps(spark, [("k", 0, "p", "  a \r\n\t b\t\n\n c  "), ("e", 0, "p", "")])) \
        .collect()
    got = {r.keymap_id: r.flat for r in flat}
    assert got == {"k": "abc", "e": ""}
    bom = read_keymaps(_keymaps(spark, [("b", 0, "p", "﻿ x \n y")])).first().flat
    assert bom == "﻿ xy"


def test_extraction_statuses_and_last_binding_wins(spark):
    layouts = default_layout(spark, layout_id=0)
    other = spark.createDataFrame([(9, None, None, None, datetime.datetime(2026, 1, 1))], LAYOUT_SCHEMA)
    docs = _keymaps(spark, [("main", 0, "a.keymap", DOC), ("none", 0, "b.keymap", "/ { };"),
                            ("nolayout", 9, "c.keymap", DOC), ("unknown", None, "d.keymap", DOC)])
    detail = km.extract_combos_detail(docs, layouts.unionByName(other))
    rows = {(r.keymap_id, r.ordinal): (r.positions, r.binding, r.status)
            for r in detail.select(*km.EXTRACT_COLUMNS).collect()}
    main = {o: v for (k, o), v in rows.items() if k == "main"}
    # The commented-out combo is not skipped: comments are part of the text.
    # Lines are joined with no separator, so a list broken over lines fuses
    # its tokens.
    assert [main[o][2] for o in sorted(main)] == [
        "ok", "bad_arity", "ok", "bad_arity", "bad_position", "bad_position", "ok", "ok", "unpaired"]
    assert main[2][0] == ["1516"] and main[1][1] == "&kp ESC"
    assert rows[("none", None)] == (None, None, "no_combos_block")
    assert {v[2] for (k, _), v in rows.items() if k in ("nolayout", "unknown")} <= \
        {"no_layout", "bad_arity", "unpaired"}
    graph = {(r.keymap_id, r.key1, r.key2): (r.binding, r.n_bound)
             for r in km.combo_graph_from(km.resolved_combos(detail)).collect()}
    # Positions 13, 14 are a, s on the stock layout; (a, s) is bound twice.
    assert graph[("main", "a", "s")] == ("&kp TAB", 2)
    assert graph[("main", "s", "a")] == ("&kp Q", 1)
    assert graph[("main", "q", "w")] == ("&kp A", 1)
    assert len([k for k in graph if k[0] == "main"]) == 3
