"""Compare layouts, and changes to them, by the typing of the whole log.

The log is reduced to counts first; only counts meet the layouts. A normalized key
name is typed with the grid label that equals it once upper-cased, the one at the
lowest position if there are several. Other names are not typed on the layout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.functions.keys import normalize_name
from typelens.operators.combos import key_costs, nearest_home_key
from typelens.operators.ranking import global_rank, rank_within

# Keys that every keyboard has outside the grid of its layout.
OUTSIDE_GRID = ("SPACE", "SHIFT")


def typed_keys(keys: DataFrame, fingers: DataFrame) -> DataFrame:
    """layout_id, name, pos, home_key, hand and cost of the key that types each name."""
    first = keys.groupBy("layout_id", normalize_name(F.col("key")).alias("name")).agg(F.min("pos").alias("pos"))
    costs = key_costs(nearest_home_key(keys, fingers), fingers)
    return first.join(costs, ["layout_id", "pos"]).select(
        "layout_id", "name", "pos", "home_key", "hand",
        (F.col("move") * F.col("distance") + F.col("press")).cast("long").alias("cost"))


def _typed_pairs(followed: DataFrame, typed: DataFrame, *columns: str) -> DataFrame:
    """Quick pairs typed on each layout: layout_id, name, following_name, count and ``columns`` of both keys, as _1 and _2."""
    first = typed.select("layout_id", "name", *(F.col(c).alias(f"{c}_1") for c in columns))
    second = typed.select("layout_id", F.col("name").alias("following_name"), *(F.col(c).alias(f"{c}_2") for c in columns))
    return (followed.where(F.col("following_name").isNotNull())
            .join(first, "name").join(second, ["layout_id", "following_name"]))


def layout_scorecard(followed: DataFrame, typed: DataFrame, layouts_ok: DataFrame) -> DataFrame:
    """The finger work of the typing in ``followed`` (name, following_name, count) on each layout.

    Columns: layout_id; n_typed, the presses typed on the layout; mean_effort,
    their mean cost (null without any); n_pairs, the quick pairs typed on it; and of these
    n_same_finger, two different keys of one finger, and n_hand_switch.
    """
    presses = (followed.groupBy("name").agg(F.sum("count").alias("n")).join(typed, "name")
               .groupBy("layout_id").agg(F.sum("n").cast("long").alias("n_typed"), F.sum(F.col("n") * F.col("cost")).alias("work")))
    pairs = _typed_pairs(followed, typed, "home_key", "hand")
    same = (F.col("home_key_1") == F.col("home_key_2")) & (F.col("name") != F.col("following_name"))
    counted = pairs.groupBy("layout_id").agg(
        F.sum("count").alias("n_pairs"), F.sum(F.when(same, F.col("count"))).alias("n_same_finger"),
        F.sum(F.when(F.col("hand_1") != F.col("hand_2"), F.col("count"))).alias("n_hand_switch"))

    def number(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return (layouts_ok.select("layout_id").join(presses, "layout_id", "left").join(counted, "layout_id", "left")
            .select("layout_id", number("n_typed"), (F.col("work") / F.col("n_typed")).cast("double").alias("mean_effort"),
                    number("n_pairs"), number("n_same_finger"), number("n_hand_switch")))


def assign_combos(counts: DataFrame, keys: DataFrame, ranked: DataFrame) -> DataFrame:
    """Give the most typed keys that a layout lacks its easiest combos, one each.

    ``counts`` are key counts (normalized_name, type, count) and ``ranked`` the
    ranked combos of each layout. Letters, and keys outside the grid, need no combo. Columns:
    layout_id, rank, normalized_name, count, kp1, kp2, effort_score.

    The missing keys are numbered once for all layouts. A layout with c combos
    that has h of those keys itself needs the first c + h of them at most, and asks for
    exactly these through an equi-join on the number.
    """
    wanted = counts.where((F.col("type") != "LETTER") & F.col("normalized_name").isNotNull()
                          & ~F.col("normalized_name").isin(list(OUTSIDE_GRID)))
    numbered = global_rank(wanted.withColumn("_below", -F.col("count")), ["_below", "normalized_name"], "_place").select(
        "_place", "normalized_name", "count")
    has = (keys.select("layout_id", normalize_name(F.col("key")).alias("normalized_name")).distinct()
           .join(numbered, "normalized_name").select("layout_id", "_place"))
    sizes = (ranked.groupBy("layout_id").agg(F.count(F.lit(1)).alias("c"))
             .join(has.groupBy("layout_id").agg(F.count(F.lit(1)).alias("h")), "layout_id", "left"))
    asked = sizes.select("layout_id", F.explode(F.sequence(
        F.lit(1), (F.col("c") + F.coalesce(F.col("h"), F.lit(0))).cast("int"))).alias("_place"))
    lacking = asked.join(has, ["layout_id", "_place"], "left_anti").join(numbered, "_place")
    return (rank_within(lacking, ["layout_id"], ["_place"])
            .join(ranked.select("layout_id", "rank", "kp1", "kp2", "effort_score"), ["layout_id", "rank"])
            .select("layout_id", "rank", "normalized_name", "count", "kp1", "kp2", "effort_score"))


# ---- swapping two keys -----------------------------------------------------------------

def swap_changes(typed: np.ndarray, effort: np.ndarray) -> np.ndarray:
    """[i, j]: change of the total effort if the labels at positions i and j trade places.

    ``typed`` counts pairs by the positions of their two labels, ``effort`` is
    the symmetric effort of two positions. Only pairs with a label at i or j change.
    """
    either = typed + typed.T
    np.fill_diagonal(either, 0)
    twice, own = np.diag(typed), np.diag(effort)
    moved = either @ effort
    stays = np.diag(moved)
    return (moved + moved.T - stays[:, None] - stays[None, :]
            + either * (2 * effort - own[:, None] - own[None, :])
            + (twice[:, None] - twice[None, :]) * (own[None, :] - own[:, None]))


def _grid(keys: pa.Table, pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``typed`` and ``effort`` of one layout, as ``swap_changes`` takes them; ``keys`` are in order of position."""
    cost, hand = keys.column("cost").to_numpy(), keys.column("hand").to_numpy()
    typed = np.zeros((len(cost), len(cost)), np.int64)
    typed[pairs.column("pos_1").to_numpy(), pairs.column("pos_2").to_numpy()] = pairs.column("count").to_numpy()
    return typed, cost[:, None] + cost[None, :] + (hand[:, None] != hand[None, :])


def _best_first(change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions, lower first, in ascending order of their change and then of position."""
    first, second = np.triu_indices(len(change), 1)
    order = np.argsort(change[first, second], kind="stable")
    return first[order], second[order]


def _swaps(keys: pa.Table, pairs: pa.Table) -> pa.Table:
    keys = keys.sort_by("pos")
    change = swap_changes(*_grid(keys, pairs))
    first, second = _best_first(change)
    n, labels = len(first), keys.column("key")
    return pa.table({
        "layout_id": pa.array(np.full(n, keys.column("layout_id")[0].as_py()), pa.int64()),
        "pos1": pa.array(first, pa.int32()), "pos2": pa.array(second, pa.int32()), "kp1": labels.take(first), "kp2": labels.take(second),
        "effort_change": change[first, second], "rank": pa.array(np.arange(1, n + 1), pa.int32())})


def _improved(keys: pa.Table, pairs: pa.Table) -> pa.Table:
    keys = keys.sort_by("pos")
    typed, effort = _grid(keys, pairs)
    labels, before, n_swaps = keys.column("key").to_pylist(), int((typed * effort).sum()), 0
    while len(labels) > 1:
        change = swap_changes(typed, effort)
        first, second = (int(p[0]) for p in _best_first(change))
        if change[first, second] >= 0:
            break
        order = np.arange(len(labels))
        order[[first, second]] = second, first
        typed = typed[np.ix_(order, order)]
        labels[first], labels[second] = labels[second], labels[first]
        n_swaps += 1
    width = 1 + max(keys.column("key_col").to_pylist())
    rows = ["".join(labels[k:k + width]) for k in range(0, len(labels), width)]
    return pa.Table.from_pylist(
        [{"layout_id": keys.column("layout_id")[0].as_py(), "n_swaps": n_swaps, "effort_before": before,
          "effort_after": int((typed * effort).sum()), "key_rows": rows}],
        pa.schema([("layout_id", pa.int64()), ("n_swaps", pa.int32()), ("effort_before", pa.int64()),
                   ("effort_after", pa.int64()), ("key_rows", pa.list_(pa.string()))]))


def _by_layout(followed: DataFrame, keys: DataFrame, fingers: DataFrame):
    """Keys with their costs, and the typed pairs by position, both grouped by layout: at most its keys, and their square."""
    costs = key_costs(nearest_home_key(keys, fingers), fingers)
    grid = keys.join(costs, ["layout_id", "pos"]).select(
        "layout_id", "pos", "key", "key_col", F.col("hand").cast("long").alias("hand"),
        (F.col("move") * F.col("distance") + F.col("press")).cast("long").alias("cost"))
    pairs = _typed_pairs(followed, typed_keys(keys, fingers), "pos").select(
        F.col("layout_id").alias("of_layout"), "pos_1", "pos_2", "count")
    return grid.groupBy("layout_id").cogroup(pairs.groupBy("of_layout"))


def best_key_swaps(followed: DataFrame, keys: DataFrame, fingers: DataFrame) -> DataFrame:
    """What every swap of two labels would change in the effort of the typing in ``followed``.

    One row per layout and pair of positions: layout_id, pos1, pos2, kp1, kp2, effort_change (negative if the
    swap helps) and rank, best first. Positions keep their fingers and costs, whatever their label.
    """
    return _by_layout(followed, keys, fingers).applyInArrow(
        _swaps, "layout_id long, pos1 int, pos2 int, kp1 string, kp2 string, effort_change long, rank int")


def improved_layouts(followed: DataFrame, keys: DataFrame, fingers: DataFrame) -> DataFrame:
    """Each layout after its best swap has been made again and again, until none helps.

    Columns: layout_id, n_swaps, effort_before, effort_after, key_rows.
    """
    return _by_layout(followed, keys, fingers).applyInArrow(
        _improved, "layout_id long, n_swaps int, effort_before long, effort_after long, key_rows array<string>")
