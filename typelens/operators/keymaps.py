"""Combos bound in firmware keymaps: extraction, resolution and combo graphs.

A document that lacks a combos block, pairs its lists badly or names
positions its layout does not have yields rows with a status instead of
failing the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.functions.keymap_text import BINDINGS, COMBOS_BLOCK, KEY_POSITIONS
from typelens.functions.keys import normalize_name
from typelens.operators.frequency import cleaned_pairs
from typelens.operators.ranking import rank_within
from typelens.sources.keymaps import read_keymaps
from typelens.sources.layouts import OK, grid_chars, validate_layouts

# Two keys pressed within less than this count as a combo.
COMBO_US = 50_000

EXTRACT_COLUMNS = ("keymap_id", "ordinal", "positions", "binding", "status")


def _layout_labels(layouts: DataFrame) -> DataFrame:
    """layout_id, layout status, n_keys and the labels in position order."""
    v = validate_layouts(layouts)
    labels = F.when(F.col("status") == OK, F.flatten(F.transform("key_rows", grid_chars)))
    return v.select("layout_id", F.col("status").alias("layout_status"), "n_keys",
                    labels.alias("labels"))


def extract_combos_detail(keymaps: DataFrame, layouts: DataFrame) -> DataFrame:
    """Extracted combos with status plus layout_id, pos1, pos2 and the layout labels.

    The layout is attached once per document, after its lists are taken out
    and before the combos are exploded: the join moves no document text.
    """
    block = F.regexp_extract(F.col("flat"), COMBOS_BLOCK, 0)
    docs = read_keymaps(keymaps).select(
        "keymap_id", "layout_id", F.col("flat").rlike(COMBOS_BLOCK).alias("_has_block"),
        F.regexp_extract_all(block, F.lit(KEY_POSITIONS), 1).alias("_pos_lists"),
        F.regexp_extract_all(block, F.lit(BINDINGS), 1).alias("_bindings")).join(_layout_labels(layouts), "layout_id", "left")

    n = F.greatest(F.size("_pos_lists"), F.size("_bindings"))
    with_block = (docs.where(F.col("_has_block"))
                  .select("*", F.explode(F.sequence(F.lit(1), n)).alias("ordinal"))
                  .where((F.col("ordinal") >= 1) & (F.col("ordinal") <= n))
                  .withColumn("_raw_pos", F.get(F.col("_pos_lists"), F.col("ordinal") - 1))
                  .withColumn("binding", F.get(F.col("_bindings"), F.col("ordinal") - 1)))
    trimmed = F.regexp_replace(F.col("_raw_pos"), r"^\s+|\s+$", "")
    with_block = with_block.withColumn(
        "positions",
        F.when(F.col("_raw_pos").isNull(), F.lit(None).cast("array<string>"))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\s+")))
    no_block = (docs.where(~F.col("_has_block"))
                .withColumn("ordinal", F.lit(None).cast("int"))
                .withColumn("positions", F.lit(None).cast("array<string>"))
                .withColumn("binding", F.lit(None).cast("string")))
    cols = ["keymap_id", "layout_id", "layout_status", "n_keys", "labels",
            "_has_block", "ordinal", "positions", "binding"]
    rows = with_block.select(*cols).unionByName(no_block.select(*cols))

    digits = F.forall("positions", lambda t: t.rlike(r"^[0-9]+$"))
    in_range = F.forall("positions", lambda t: F.coalesce(
        t.try_cast("decimal(38,0)") < F.col("n_keys"), F.lit(False)))
    status = (F.when(~F.col("_has_block"), "no_combos_block")
              .when(F.col("positions").isNull() | F.col("binding").isNull(), "unpaired")
              .when(F.size("positions") != 2, "bad_arity")
              .when(F.col("layout_status").isNull() | (F.col("layout_status") != OK), "no_layout")
              .when(~digits | ~in_range, "bad_position")
              .otherwise("ok"))
    ok = status == "ok"
    p1 = F.when(ok, F.get(F.col("positions"), 0).cast("int"))
    p2 = F.when(ok, F.get(F.col("positions"), 1).cast("int"))
    return rows.select(
        "keymap_id", "layout_id", F.col("ordinal").cast("int").alias("ordinal"), "positions",
        "binding", status.alias("status"), p1.alias("pos_a"), p2.alias("pos_b"), "labels")


def extract_combos(keymaps: DataFrame, layouts: DataFrame) -> DataFrame:
    """keymap_id, ordinal, positions, binding, status per extracted combo."""
    return extract_combos_detail(keymaps, layouts).select(*EXTRACT_COLUMNS)


def resolved_combos(detail: DataFrame) -> DataFrame:
    """Well-formed combos with labels key1, key2 in written order and positions."""
    ok = detail.where(F.col("status") == "ok")
    return ok.select(
        "keymap_id", "layout_id", "ordinal",
        F.get(F.col("labels"), F.col("pos_a")).alias("key1"),
        F.get(F.col("labels"), F.col("pos_b")).alias("key2"),
        "binding", "pos_a", "pos_b")


def resolve_combo_keys(keymaps: DataFrame, layouts: DataFrame) -> DataFrame:
    """keymap_id, layout_id, ordinal, key1, key2, binding of each ok combo."""
    return resolved_combos(extract_combos_detail(keymaps, layouts)).select(
        "keymap_id", "layout_id", "ordinal", "key1", "key2", "binding")


def combo_graph_from(resolved: DataFrame) -> DataFrame:
    """One directed edge per (keymap_id, key1, key2); the largest ordinal's
    binding wins and n_bound counts the merged rows. Positions are kept."""
    return (resolved.groupBy("keymap_id", "key1", "key2")
            .agg(F.first("layout_id").alias("layout_id"),
                 F.max_by("binding", "ordinal").alias("binding"),
                 F.count(F.lit(1)).alias("n_bound"),
                 F.first("pos_a").alias("pos_a"), F.first("pos_b").alias("pos_b")))


def combo_graph(keymaps: DataFrame, layouts: DataFrame) -> DataFrame:
    """keymap_id, layout_id, key1, key2, binding, n_bound."""
    g = combo_graph_from(resolved_combos(extract_combos_detail(keymaps, layouts)))
    return g.select("keymap_id", "layout_id", "key1", "key2", "binding", "n_bound")


def keymap_status_summary(extracted: DataFrame) -> DataFrame:
    """keymap_id, status, n: extracted combos per keymap and status."""
    return extracted.groupBy("keymap_id", "status").agg(F.count(F.lit(1)).alias("n"))


def bound_combo_efforts(graph: DataFrame, scored: DataFrame, ranked: DataFrame) -> DataFrame:
    """Each combo-graph edge with the effort score of its unordered position
    pair on the keymap's layout, and its rank among playable combos (null for
    same-finger pairs). ``graph`` carries pos_a and pos_b."""
    edges = graph.select(
        "keymap_id", "layout_id", "key1", "key2", "binding",
        F.least("pos_a", "pos_b").alias("pos1"), F.greatest("pos_a", "pos_b").alias("pos2"))
    scores = scored.select("layout_id", "pos1", "pos2", "effort_score")
    ranks = ranked.select("layout_id", "pos1", "pos2", "rank")
    keys = ["layout_id", "pos1", "pos2"]
    return (edges.join(scores, keys, "left").join(ranks, keys, "left")
            .select("keymap_id", "key1", "key2", "binding", "effort_score", "rank"))


def unbound_easy_combos(keymaps: DataFrame, layout_status: DataFrame, graph: DataFrame,
                        ranked: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` lowest-ranked combos of each keymap's layout that the keymap
    does not bind in either direction; new_rank numbers them 1 .. top.

    A keymap with b bound edges can exclude at most b ranked combos, so only
    ranks 1 .. top + b are candidates: each keymap asks for exactly those
    ranks through an equi-join on (layout_id, rank), which spreads a layout
    shared by many keymaps over many join keys.
    """
    n_edges = graph.groupBy("keymap_id").agg(F.count(F.lit(1)).alias("n_edges"))
    ok_layouts = layout_status.where(F.col("status") == OK).select("layout_id")
    wanted = (keymaps.select("keymap_id", "layout_id")
              .join(ok_layouts, "layout_id")
              .join(n_edges, "keymap_id", "left")
              .select("keymap_id", "layout_id",
                      F.explode(F.sequence(F.lit(1), F.lit(top) + F.coalesce(F.col("n_edges"), F.lit(0))))
                      .alias("rank")))
    cand = wanted.join(ranked.select("layout_id", "rank", "kp1", "kp2", "effort_score"),
                       ["layout_id", "rank"])
    bound = graph.select("keymap_id", F.least("key1", "key2").alias("_a"),
                         F.greatest("key1", "key2").alias("_b")).distinct()
    free = cand.join(bound, (cand.keymap_id == bound.keymap_id)
                     & (F.least(cand.kp1, cand.kp2) == bound._a)
                     & (F.greatest(cand.kp1, cand.kp2) == bound._b), "left_anti")
    numbered = rank_within(free, ["keymap_id"], ["rank"], "new_rank")
    return (numbered.where(F.col("new_rank") <= top)
            .select("keymap_id", F.col("new_rank").cast("int").alias("new_rank"),
                    "kp1", "kp2", "effort_score", F.col("rank").cast("int").alias("rank")))


def adjacent_bound_combos(graph: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Combo-graph edges whose keys are physical neighbours on the keymap's layout."""
    adj = adjacency.select("layout_id", F.least("key1", "key2").alias("_a"),
                           F.greatest("key1", "key2").alias("_b"))
    edges = graph.select("keymap_id", "layout_id", "key1", "key2", "binding",
                         F.least("key1", "key2").alias("_a"), F.greatest("key1", "key2").alias("_b"))
    return (edges.join(adj, ["layout_id", "_a", "_b"])
            .select("keymap_id", "layout_id", "key1", "key2", "binding"))


def combo_misfires(graph: DataFrame, events: DataFrame, sessions: DataFrame, combo_us: int = COMBO_US) -> DataFrame:
    """How often users of a keymap typed the two keys of a bound combo in a row, and
    how often so fast that the keyboard would take it for the combo.

    One row per edge of ``graph``: keymap_id, key1, key2, binding, n_pairs, n_misfires (gaps below
    ``combo_us``). Order of the two keys does not matter. Only sessions that name the keymap count.

    Most sessions name no keymap, so theirs are left out before the pairs are
    formed; pairs are counted per session before they meet the keymaps.
    """
    users = sessions.where(F.col("keymap_id").isNotNull()).select(F.col("session_file").alias("session"), "keymap_id")
    pairs = cleaned_pairs(events.join(users.select("session"), "session", "left_semi"))
    keys = [F.least("name", "following_name").alias("_a"), F.greatest("name", "following_name").alias("_b")]
    per_session = pairs.groupBy("session", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("gap_us") < F.lit(combo_us)).alias("fast"))
    typed = per_session.join(users, "session").groupBy("keymap_id", "_a", "_b").agg(
        F.sum("n").alias("n"), F.sum("fast").alias("fast"))
    key1, key2 = normalize_name(F.col("key1")), normalize_name(F.col("key2"))
    edges = graph.select("keymap_id", "key1", "key2", "binding", F.least(key1, key2).alias("_a"), F.greatest(key1, key2).alias("_b"))
    return edges.join(typed, ["keymap_id", "_a", "_b"], "left").select(
        "keymap_id", "key1", "key2", "binding", F.coalesce("n", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("fast", F.lit(0)).cast("long").alias("n_misfires"))
