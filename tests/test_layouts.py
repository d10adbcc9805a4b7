"""Layout validation, geometry and combo ranking."""

import datetime

from collections import Counter

from typelens.operators import combos as cmb
from typelens.operators import layout as lay
from typelens.sources import layouts as lsrc
from helpers import LAYOUT_SCHEMA

# Effort scores of the stock layout's ranking: score -> number of combos.
DEFAULT_SCORE_HISTOGRAM = {0: 2, 1: 10, 2: 20, 3: 41, 4: 42, 5: 34, 6: 18, 7: 23, 8: 30, 9: 30,
                           10: 16, 11: 17, 12: 34, 13: 46, 14: 30, 15: 10, 17: 14, 18: 32, 19: 40,
                           20: 20, 21: 4, 23: 13, 24: 8, 25: 8, 29: 12, 35: 4}

FINGERS = [dict(home_key="a", move_effort=1, press_effort=0, hand=0),
           dict(home_key="b", move_effort=1, press_effort=0, hand=1)]


def _layouts(spark, rows):
    when = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, None, kr, f, when) for i, kr, f in rows], LAYOUT_SCHEMA)


def test_default_ranking(spark):
    layouts = lsrc.default_layout(spark)
    keys = lay.layout_keys(layouts)
    fingers = lsrc.fingers_table(layouts)
    scored = cmb.combo_table(keys, fingers)
    assert scored.count() == 630
    ranked = cmb.rank_combos(cmb.distinct_finger_combos(scored)).orderBy("rank").collect()
    assert len(ranked) == 558
    assert Counter(r.effort_score for r in ranked) == DEFAULT_SCORE_HISTOGRAM
    head = [(r.kp1, r.kp2, r.effort1, r.effort2, r.home_finger1, r.home_finger2, r.effort_score)
            for r in ranked[:5]]
    assert head == [("d", "f", 0, 0, "d", "f", 0), ("j", "k", 0, 0, "j", "k", 0),
                    ("r", "d", 1, 0, "f", "d", 1), ("u", "k", 1, 0, "j", "k", 1),
                    ("d", "g", 0, 1, "d", "f", 1)]
    tail = [(r.kp1, r.kp2, r.home_finger1, r.home_finger2, r.effort_score) for r in ranked[-3:]]
    assert tail == [("1", "6", "a", ";", 35), ("4", "3", ";", "a", 35), ("3", "6", "a", ";", 35)]
    assert [r.rank for r in ranked] == list(range(1, 559))


def test_default_adjacency_has_101_edges(spark):
    keys = lay.layout_keys(lsrc.default_layout(spark))
    assert lay.layout_adjacency(keys).count() == 101


def test_grid_edge_count_formula(spark):
    rows = []
    shapes = [(2, 12), (3, 10), (4, 14), (1, 5), (3, 1)]
    for i, (r, c) in enumerate(shapes):
        labels = [chr(0x4E00 + i * 100 + k) for k in range(r * c)]
        grid = ["".join(labels[j * c:(j + 1) * c]) for j in range(r)]
        fingers = [dict(home_key=labels[0], move_effort=1, press_effort=0, hand=0)]
        rows.append((i, grid, fingers))
    edges = {row.layout_id: row["count"] for row in
             lay.layout_adjacency(lay.layout_keys(_layouts(spark, rows))).groupBy("layout_id").count().collect()}
    for i, (r, c) in enumerate(shapes):
        want = r * (c - 1) + (r - 1) * c + 2 * (r - 1) * (c - 1)
        assert edges.get(i, 0) == want


def test_validation_statuses(spark):
    bad_hand = [dict(home_key="a", move_effort=1, press_effort=0, hand=2)]
    twice = FINGERS + [dict(home_key="a", move_effort=2, press_effort=0, hand=0)]
    missing = [dict(home_key="z", move_effort=1, press_effort=0, hand=0)]
    null_cost = [dict(home_key="a", move_effort=None, press_effort=0, hand=0)]
    cases = {
        1: (["ab", "cd"], FINGERS, "ok"),
        2: (None, FINGERS, "no_grid"),
        3: ([], FINGERS, "no_grid"),
        4: (["ab", ""], FINGERS, "no_grid"),
        5: (["ab", "c"], FINGERS, "ragged"),
        6: (["ab", "ca"], FINGERS, "repeated_label"),
        7: (["ab", "cd"], None, "no_fingers"),
        8: (["ab", "cd"], bad_hand, "bad_finger"),
        9: (["ab", "cd"], twice, "bad_finger"),
        10: (["ab", "cd"], missing, "home_not_in_grid"),
        11: (["ab", "cd"], null_cost, "bad_finger"),
        12: (["aB", "Ab"], FINGERS, "ok"),
        13: (["ñß", "Σb"], [dict(home_key="ñ", move_effort=1, press_effort=0, hand=0)], "ok"),
    }
    got = {r.layout_id: (r.status, r.n_keys) for r in
           lsrc.load_layouts(_layouts(spark, [(i, g, f) for i, (g, f, _) in cases.items()])).collect()}
    for i, (_, _, status) in cases.items():
        assert got[i][0] == status, i
        assert (got[i][1] == 4) == (status == "ok")


def test_nearest_home_key_tie_goes_to_smaller_label(spark):
    fingers = [dict(home_key="c", move_effort=1, press_effort=0, hand=0),
               dict(home_key="a", move_effort=9, press_effort=9, hand=1)]
    layouts = _layouts(spark, [(1, ["abc"], fingers)])
    keys = lay.layout_keys(layouts)
    nearest = {r.key: (r.home_key, r.distance) for r in
               cmb.nearest_home_key(keys, lsrc.fingers_table(layouts)).collect()}
    assert nearest == {"a": ("a", 0), "b": ("a", 1), "c": ("c", 0)}


def test_pairs_are_linear_in_layouts(spark):
    layouts = _layouts(spark, [(i, ["abcd", "efgh"], FINGERS) for i in range(5)])
    pairs = cmb.key_pairs(lay.layout_keys(layouts))
    assert pairs.count() == 5 * 28
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_heat_is_null_for_unweighted_and_flat_layouts(spark):
    edges = spark.createDataFrame(
        [(1, "a", "b", 5), (1, "b", "c", 15), (1, "c", "d", None), (2, "a", "b", 3), (2, "b", "c", 3)],
        "layout_id long, key1 string, key2 string, weight long")
    heat = {(r.layout_id, r.key1): r.heat for r in lay.edge_heat(edges).collect()}
    assert heat == {(1, "a"): 0.0, (1, "b"): 1.0, (1, "c"): None, (2, "a"): None, (2, "b"): None}
