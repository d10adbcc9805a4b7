"""One function per result: each reads the input tables of a folder and
returns the result as a lazy DataFrame.

The folder holds ``keypress_log``, ``capture_sessions``, ``layouts``,
``keymaps`` and ``bigram_exports`` as Parquet. Nothing is collected; the
caller decides how to write or show the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typelens import tables
from typelens.operators import combos as cmb
from typelens.operators import comparison as cmp
from typelens.operators import events as ev
from typelens.operators import frequency as fq
from typelens.operators import keymaps as km
from typelens.operators import layout as lay
from typelens.operators import patterns as pat
from typelens.operators import sessions as ses
from typelens.operators import typists as typ
from typelens.operators.sequence import followed_counts, quick_pairs, typing_bursts, with_following_key as _with_following
from typelens.session import tasks_for
from typelens.sources import bigram_exports as bex
from typelens.sources import keypress_log as klog
from typelens.sources import layouts as lsrc


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.keypress_events(tables.load(spark, folder, "keypress_log"))


def _layouts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "layouts")


# ---- keypress log: reading and enrichment --------------------------------

def keypress_events(spark: SparkSession, folder: str) -> DataFrame:
    return _events(spark, folder)


def read_keypress_log(spark: SparkSession, folder: str) -> DataFrame:
    return klog.read_keypress_log(tables.load(spark, folder, "keypress_log"))


def read_keypress_log_drop_corrupt(spark: SparkSession, folder: str) -> DataFrame:
    return klog.read_keypress_log(tables.load(spark, folder, "keypress_log"), drop_corrupt=True)


def with_source_file(spark: SparkSession, folder: str) -> DataFrame:
    return ev.with_source_file(tables.load(spark, folder, "keypress_log"))


def with_event_id(spark: SparkSession, folder: str) -> DataFrame:
    return ev.with_event_id(tables.load(spark, folder, "keypress_log"))


def with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return ev.with_event_time(tables.load(spark, folder, "keypress_log"))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    return ev.normalize_names(tables.load(spark, folder, "keypress_log"))


def classify_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ev.classify_keys(_events(spark, folder))


def drop_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ev.drop_keys(_events(spark, folder)).select(
        "session", "line_no", "event_us", "normalized_name", "type")


def non_letter_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.non_letter_events(_events(spark, folder)).select(
        "session", "line_no", "event_us", "name", "normalized_name", "type")


def keypress_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ev.dedup_keypresses(tables.load(spark, folder, "keypress_log"))


# ---- key and pair frequencies ---------------------------------------------

def total_keypresses(spark: SparkSession, folder: str) -> DataFrame:
    return fq.total_keypresses(tables.load(spark, folder, "keypress_log"))


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fq.key_counts(_events(spark, folder))


def order_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return fq.order_by_count(fq.key_counts(_events(spark, folder)), ["normalized_name"])


def non_letter_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fq.non_letter_counts(fq.key_counts(_events(spark, folder)))


def with_following_key(spark: SparkSession, folder: str) -> DataFrame:
    return _with_following(_events(spark, folder).drop("name", "corrupt"))


def bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return quick_pairs(_events(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fq.bigram_counts(_events(spark, folder))


def cleaned_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fq.cleaned_bigram_counts(_events(spark, folder))


def letter_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return fq.letter_bigrams(fq.cleaned_bigram_counts(_events(spark, folder)))


def mirror_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return fq.mirror_pairs(letter_bigrams(spark, folder))


def symmetric_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fq.symmetric_pair_counts(letter_bigrams(spark, folder))


def key_confusions(spark: SparkSession, folder: str) -> DataFrame:
    return pat.key_confusions(_events(spark, folder))


def frequent_key_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of three and more keys that a tenth of all capture files hold."""
    log = tables.load(spark, folder, "keypress_log")
    return pat.frequent_sequences(ev.keypress_events(log), log.select("session_file").distinct().count())


# ---- exported bigram files --------------------------------------------------

def read_bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bex.read_bigram_counts(tables.load(spark, folder, "bigram_exports"))


def bigram_edges_from(counts: DataFrame) -> DataFrame:
    """export_file, key1, key2, count of letter-to-letter rows, lower-cased."""
    return (counts.where((F.col("type") == "LETTER") & (F.col("following_type") == "LETTER")
                         & F.col("name").isNotNull() & F.col("following_name").isNotNull())
            .select("export_file", F.lower("name").alias("key1"),
                    F.lower("following_name").alias("key2"), "count"))


def bigram_edges(spark: SparkSession, folder: str) -> DataFrame:
    return bigram_edges_from(read_bigram_counts(spark, folder))


def export_pair_counts(edges: DataFrame) -> DataFrame:
    """Two-way counts per export file: n(a,b) + n(b,a), 2 n(a,a) for a repeat."""
    rows = edges.where(F.col("count").isNotNull())
    both = F.array(F.struct(F.col("key1").alias("key1"), F.col("key2").alias("key2")),
                   F.struct(F.col("key2").alias("key1"), F.col("key1").alias("key2")))
    mirrored = rows.select("export_file", F.inline(both), "count")
    return mirrored.groupBy("export_file", "key1", "key2").agg(
        F.sum("count").cast("long").alias("count"))


def bigram_export_import_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_pair_counts(bigram_edges(spark, folder))


# ---- layouts and combos -------------------------------------------------------

def load_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return lsrc.load_layouts(_layouts(spark, folder))


def layout_keys(spark: SparkSession, folder: str) -> DataFrame:
    return lay.layout_keys(_layouts(spark, folder))


def layout_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return lay.layout_adjacency(lay.layout_keys(_layouts(spark, folder)))


def node_positions(spark: SparkSession, folder: str) -> DataFrame:
    return lay.node_positions(lay.layout_keys(_layouts(spark, folder)))


def weight_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    edges = layout_adjacency(spark, folder)
    return lay.weight_adjacency(edges, symmetric_pair_counts(spark, folder), counts_bounded=True)


def weight_range(spark: SparkSession, folder: str) -> DataFrame:
    ok = lsrc.valid_layouts(_layouts(spark, folder))
    return lay.weight_range(weight_adjacency(spark, folder), ok)


def edge_heat(spark: SparkSession, folder: str) -> DataFrame:
    return lay.edge_heat(weight_adjacency(spark, folder))


def _keys_and_fingers(spark: SparkSession, folder: str):
    layouts = _layouts(spark, folder)
    return lay.layout_keys(layouts), lsrc.fingers_table(layouts)


def key_pairs(spark: SparkSession, folder: str) -> DataFrame:
    keys, _ = _keys_and_fingers(spark, folder)
    return cmb.key_pairs(keys)


def nearest_home_key(spark: SparkSession, folder: str) -> DataFrame:
    keys, fingers = _keys_and_fingers(spark, folder)
    return cmb.nearest_home_key(keys, fingers)


def attach_finger_costs(spark: SparkSession, folder: str) -> DataFrame:
    keys, fingers = _keys_and_fingers(spark, folder)
    return cmb.attach_finger_costs(cmb.key_pairs(keys), cmb.nearest_home_key(keys, fingers), fingers)


def effort_scores(spark: SparkSession, folder: str) -> DataFrame:
    keys, fingers = _keys_and_fingers(spark, folder)
    return cmb.combo_table(keys, fingers)


def distinct_finger_combos(spark: SparkSession, folder: str) -> DataFrame:
    return cmb.distinct_finger_combos(effort_scores(spark, folder))


def rank_combos(spark: SparkSession, folder: str) -> DataFrame:
    return cmb.rank_combos(distinct_finger_combos(spark, folder))


def best_key_swaps(spark: SparkSession, folder: str) -> DataFrame:
    keys, fingers = _keys_and_fingers(spark, folder)
    return cmp.best_key_swaps(followed_counts(ev.drop_keys(_events(spark, folder))), keys, fingers)


# ---- keymaps --------------------------------------------------------------------

def read_keymaps(spark: SparkSession, folder: str) -> DataFrame:
    from typelens.sources.keymaps import read_keymaps as _read
    return _read(tables.load(spark, folder, "keymaps"))


def _keymap_detail(spark: SparkSession, folder: str) -> DataFrame:
    return km.extract_combos_detail(tables.load(spark, folder, "keymaps"), _layouts(spark, folder))


def extract_combos(spark: SparkSession, folder: str) -> DataFrame:
    return _keymap_detail(spark, folder).select(*km.EXTRACT_COLUMNS)


def resolve_combo_keys(spark: SparkSession, folder: str) -> DataFrame:
    return km.resolved_combos(_keymap_detail(spark, folder)).select(
        "keymap_id", "layout_id", "ordinal", "key1", "key2", "binding")


def _graph(spark: SparkSession, folder: str) -> DataFrame:
    return km.combo_graph_from(km.resolved_combos(_keymap_detail(spark, folder)))


def combo_graph(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(spark, folder).select("keymap_id", "layout_id", "key1", "key2", "binding", "n_bound")


def keymap_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return km.keymap_status_summary(extract_combos(spark, folder))


def bound_combo_efforts(spark: SparkSession, folder: str) -> DataFrame:
    scored = effort_scores(spark, folder)
    ranked = cmb.rank_combos(cmb.distinct_finger_combos(scored))
    return km.bound_combo_efforts(_graph(spark, folder), scored, ranked)


def unbound_easy_combos(spark: SparkSession, folder: str) -> DataFrame:
    layouts = _layouts(spark, folder)
    return km.unbound_easy_combos(tables.load(spark, folder, "keymaps"), lsrc.load_layouts(layouts),
                                  _graph(spark, folder), rank_combos(spark, folder))


def adjacent_bound_combos(spark: SparkSession, folder: str) -> DataFrame:
    return km.adjacent_bound_combos(_graph(spark, folder), layout_adjacency(spark, folder))


# ---- typists, sessions, time ------------------------------------------------------

def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load(spark, folder, "capture_sessions")


def typist_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return typ.typist_key_counts(_events(spark, folder), _sessions(spark, folder))


def typing_speed_per_typist(spark: SparkSession, folder: str) -> DataFrame:
    return typ.typing_speed_per_typist(quick_pairs(_events(spark, folder)), _sessions(spark, folder))


def typist_local_hours(spark: SparkSession, folder: str) -> DataFrame:
    return typ.typist_local_hours(_events(spark, folder), _sessions(spark, folder))


def session_typing_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return typ.session_typing_bursts(typing_bursts(_events(spark, folder)), _sessions(spark, folder))


def _typist_cleaned_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return typ.typist_pair_counts(fq.cleaned_pairs(_events(spark, folder)), _sessions(spark, folder))


def top_bigrams_per_typist(spark: SparkSession, folder: str) -> DataFrame:
    return typ.top_bigrams_per_typist(_typist_cleaned_pairs(spark, folder))


def approx_distinct_bigrams_per_typist(spark: SparkSession, folder: str) -> DataFrame:
    return typ.approx_distinct_bigrams_per_typist(_typist_cleaned_pairs(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ses.session_summary(_events(spark, folder), _sessions(spark, folder))


def out_of_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.load(spark, folder, "keypress_log")
    return ses.out_of_order_sessions(ev.keypress_events(log), tasks=tasks_for(log.count()))


def hourly_keypress_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ses.hourly_keypress_activity(_events(spark, folder))


def bigram_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ses.bigram_gap_quantiles(fq.cleaned_pairs(_events(spark, folder)))


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return ses.manifest_reconciliation(tables.load(spark, folder, "keypress_log"),
                                       _sessions(spark, folder))


def layout_typed_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of each valid layout weighted only by sessions typed on it."""
    events = _events(spark, folder)
    sessions = _sessions(spark, folder).where(F.col("layout_id").isNotNull()).select(
        F.col("session_file").alias("session"), "layout_id")
    pairs = fq.cleaned_pairs(events).where(
        (F.col("type") == "LETTER") & (F.col("following_type") == "LETTER"))
    per_session = pairs.groupBy("session", "name", "following_name").agg(F.count(F.lit(1)).alias("n"))
    per_layout = (per_session.join(sessions, "session")
                  .groupBy("layout_id", "name", "following_name").agg(F.sum("n").alias("count")))
    k1, k2 = F.lower("name"), F.lower("following_name")
    both = F.array(F.struct(k1.alias("key1"), k2.alias("key2")), F.struct(k2.alias("key1"), k1.alias("key2")))
    sym = (per_layout.select("layout_id", F.inline(both), "count")
           .groupBy("layout_id", "key1", "key2").agg(F.sum("count").cast("long").alias("weight")))
    edges = layout_adjacency(spark, folder)
    weighted = edges.join(sym, ["layout_id", "key1", "key2"], "left")
    return lay.edge_heat(weighted.select("layout_id", "key1", "key2", "weight"))


def exported_heat_map_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Layout edges weighted by the summed two-way counts of all export files."""
    per_file = bigram_export_import_job(spark, folder)
    total = per_file.groupBy("key1", "key2").agg(F.sum("count").cast("long").alias("count"))
    weighted = lay.weight_adjacency(layout_adjacency(spark, folder), total)
    return lay.edge_heat(weighted)


def typed_combo_effort(spark: SparkSession, folder: str) -> DataFrame:
    """Effort of each layout's key pairs weighted by how often they are typed there.

    Cleaned letter pairs of the sessions captured on a layout are counted in
    either order, placed on the layout by exact label (lower case), and
    joined to the pair's effort score. One row per position pair with at
    least one typed pair: layout_id, pos1, pos2, kp1, kp2, effort_score,
    typed, and effort_load = effort_score x typed, which shows the effortful
    pairs a typist meets most. Pairs of one key repeated are left out.
    """
    events = _events(spark, folder)
    sessions = _sessions(spark, folder).where(F.col("layout_id").isNotNull()).select(
        F.col("session_file").alias("session"), "layout_id")
    letters = fq.cleaned_pairs(events).where(
        (F.col("type") == "LETTER") & (F.col("following_type") == "LETTER"))
    per_session = letters.groupBy("session", "name", "following_name").agg(F.count(F.lit(1)).alias("n"))
    per_layout = (per_session.join(sessions, "session")
                  .groupBy("layout_id", "name", "following_name").agg(F.sum("n").alias("n")))
    keys = lay.layout_keys(_layouts(spark, folder))
    a = keys.select(F.col("layout_id").alias("_la"), F.col("key").alias("_ka"), F.col("pos").alias("pos_a"))
    b = keys.select(F.col("layout_id").alias("_lb"), F.col("key").alias("_kb"), F.col("pos").alias("pos_b"))
    placed = (per_layout
              .join(a, (F.col("layout_id") == F.col("_la")) & (F.lower("name") == F.col("_ka")))
              .join(b, (F.col("layout_id") == F.col("_lb")) & (F.lower("following_name") == F.col("_kb")))
              .where(F.col("pos_a") != F.col("pos_b")))
    typed = (placed.groupBy("layout_id", F.least("pos_a", "pos_b").alias("pos1"),
                            F.greatest("pos_a", "pos_b").alias("pos2"))
             .agg(F.sum("n").cast("long").alias("typed")))
    scored = effort_scores(spark, folder).select("layout_id", "pos1", "pos2", "kp1", "kp2", "effort_score")
    return (typed.join(scored, ["layout_id", "pos1", "pos2"])
            .select("layout_id", "pos1", "pos2", "kp1", "kp2", "effort_score", "typed",
                    (F.col("effort_score") * F.col("typed")).cast("long").alias("effort_load")))


def layout_finger_load(spark: SparkSession, folder: str) -> DataFrame:
    """How the presses typed on each layout fall on its fingers.

    Presses of the sessions captured on a layout are counted per key, first
    per session and then per layout, placed on the layout by exact label
    (the lower-cased name), and given to the key's nearest home finger.
    One row per layout and home finger that took presses: layout_id,
    home_key, hand, presses and share, the finger's part of the layout's
    placed presses. Keys that are no label of the layout are not placed.
    """
    events = _events(spark, folder)
    sessions = _sessions(spark, folder).where(F.col("layout_id").isNotNull()).select(
        F.col("session_file").alias("session"), "layout_id")
    per_session = (events.where(F.col("normalized_name").isNotNull())
                   .groupBy("session", F.lower("normalized_name").alias("key"))
                   .agg(F.count(F.lit(1)).alias("n")))
    per_layout = (per_session.join(sessions, "session")
                  .groupBy("layout_id", "key").agg(F.sum("n").alias("n")))
    layouts = _layouts(spark, folder)
    keys, fingers = lay.layout_keys(layouts), lsrc.fingers_table(layouts)
    nearest = cmb.nearest_home_key(keys, fingers).select("layout_id", "key", "home_key")
    loads = (per_layout.join(nearest, ["layout_id", "key"])
             .groupBy("layout_id", "home_key").agg(F.sum("n").cast("long").alias("presses"))
             .join(fingers.select("layout_id", "home_key", "hand"), ["layout_id", "home_key"]))
    total = F.sum("presses").over(Window.partitionBy("layout_id"))
    return loads.select("layout_id", "home_key", "hand", "presses",
                        (F.col("presses") / total).alias("share"))
