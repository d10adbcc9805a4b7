"""Two-key combos: enumerate position pairs, cost them by finger, rank them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.operators.ranking import rank_within

COMBO_COLUMNS = ("layout_id", "pos1", "pos2", "kp1", "kp2", "effort1", "effort2",
                 "home_finger1", "home_finger2", "effort_score")


def key_pairs(keys: DataFrame) -> DataFrame:
    """layout_id, pos1, pos2, kp1, kp2: unordered position pairs, lower first.

    An equi-join on layout_id with the condition pos1 < pos2: quadratic in
    the keys of one layout, linear in layouts.
    """
    a = keys.select("layout_id", F.col("pos").alias("pos1"), F.col("key").alias("kp1"))
    b = keys.select("layout_id", F.col("pos").alias("pos2"), F.col("key").alias("kp2"))
    return (a.join(b, "layout_id").where(F.col("pos1") < F.col("pos2"))
            .select("layout_id", "pos1", "pos2", "kp1", "kp2"))


def nearest_home_key(keys: DataFrame, fingers: DataFrame) -> DataFrame:
    """layout_id, pos, key, home_key, distance: the Manhattan-nearest home key.

    Ties go to the home key smallest in code point order.
    """
    homes = (fingers.select("layout_id", "home_key")
             .join(keys.select("layout_id", F.col("key").alias("home_key"),
                               F.col("key_row").alias("h_row"), F.col("key_col").alias("h_col")),
                   ["layout_id", "home_key"]))
    dist = (F.abs(F.col("key_row") - F.col("h_row")) + F.abs(F.col("key_col") - F.col("h_col"))).cast("int")
    cand = keys.join(homes, "layout_id").select(
        "layout_id", "pos", "key", F.struct(dist.alias("distance"), F.col("home_key")).alias("c"))
    best = cand.groupBy("layout_id", "pos", "key").agg(F.min("c").alias("c"))
    return best.select("layout_id", "pos", "key", "c.home_key", "c.distance")


def key_costs(nearest: DataFrame, fingers: DataFrame) -> DataFrame:
    """Each key's home finger, distance, move and press cost and hand."""
    return nearest.join(fingers, ["layout_id", "home_key"]).select(
        "layout_id", "pos", "home_key", "distance",
        F.col("move_effort").alias("move"), F.col("press_effort").alias("press"), "hand")


def attach_finger_costs(pairs: DataFrame, nearest: DataFrame, fingers: DataFrame) -> DataFrame:
    """Pairs with home_finger, effort (distance), move, press and hand for both keys."""
    costs = key_costs(nearest, fingers)

    def side(n: int) -> DataFrame:
        return costs.select(
            "layout_id", F.col("pos").alias(f"pos{n}"), F.col("home_key").alias(f"home_finger{n}"),
            F.col("distance").alias(f"effort{n}"), F.col("move").alias(f"move{n}"),
            F.col("press").alias(f"press{n}"), F.col("hand").alias(f"hand{n}"))

    joined = pairs.join(side(1), ["layout_id", "pos1"]).join(side(2), ["layout_id", "pos2"])
    return joined.select(
        "layout_id", "pos1", "pos2", "kp1", "kp2", "home_finger1", "home_finger2",
        "effort1", "effort2", "move1", "move2", "press1", "press2", "hand1", "hand2")


def effort_scores(costed: DataFrame) -> DataFrame:
    """effort_score = move1 x effort1 + move2 x effort2 + press1 + press2,
    plus 1 when the two keys are on different hands."""
    score = (F.col("move1") * F.col("effort1") + F.col("move2") * F.col("effort2")
             + F.col("press1") + F.col("press2")
             + (F.col("hand1") != F.col("hand2")).cast("int"))
    return costed.withColumn("effort_score", score.cast("int")).select(*COMBO_COLUMNS)


def distinct_finger_combos(scored: DataFrame) -> DataFrame:
    """Pairs that do not need the same finger twice."""
    return scored.where(F.col("home_finger1") != F.col("home_finger2"))


def rank_combos(playable: DataFrame) -> DataFrame:
    """Add ``rank`` 1, 2, ... per layout in ascending (effort_score, pos1, pos2)."""
    ranked = rank_within(playable, ["layout_id"], ["effort_score", "pos1", "pos2"])
    return ranked.select("layout_id", "rank", *COMBO_COLUMNS[1:])


def combo_table(keys: DataFrame, fingers: DataFrame) -> DataFrame:
    """Scored pairs of every valid layout, same-finger pairs included."""
    nearest = nearest_home_key(keys, fingers)
    return effort_scores(attach_finger_costs(key_pairs(keys), nearest, fingers))
