"""End-to-end jobs: each computes a result, writes its files and returns the
result as a DataFrame read from what it wrote or from its checkpointed plan.

Every job takes the folder of input tables and an output folder; without an
output folder it writes below the shared checkpoint folder
(``spark.checkpoint.dir``), in a folder named for the run. Outputs are
written in overwrite mode, so running a job again over the same input
replaces its files with the same content instead of adding to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typelens import tables
from typelens.operators import comparison as cmp
from typelens.operators import events as ev
from typelens.operators import frequency as fq
from typelens.operators import keymaps as km
from typelens.operators import layout as lay
from typelens.operators.ranking import global_rank
from typelens.operators.sequence import followed_counts
from typelens.session import new_work_dir, open_side_by_side
from typelens.sources import csv_files
from typelens.sources import layouts as lsrc
from typelens.plans import results

PAIR_ORDER = ["count", "name", "following_name"]


def _out(spark: SparkSession, out: str | None, purpose: str) -> str:
    return out or new_work_dir(spark, purpose)


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- frequency reports -----------------------------------------------------------

def key_frequency_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Key counts ranked rarest first, exported as CSV, with the total and the
    non-letter counts written beside them.

    Writes ``key_counts/`` (CSV, header normalized_name,type,count),
    ``non_letter_counts/`` (Parquet) and ``total/`` (Parquet, one row ``n``).
    The total is the sum of the key counts, which counts every line of the
    log, so the log is scanned once.
    """
    out = _out(spark, out, "key-frequency-report")
    counts = fq.key_counts(results._events(spark, folder))
    ranked = fq.order_by_count(counts, ["normalized_name"])
    csv_files.write_key_counts_csv(ranked, os.path.join(out, "key_counts"), mode="overwrite")
    ranked.agg(F.sum("count").cast("long").alias("n")).write.mode("overwrite").parquet(
        os.path.join(out, "total"))
    fq.non_letter_counts(ranked.drop("rank")).write.mode("overwrite").parquet(
        os.path.join(out, "non_letter_counts"))
    return ranked


def _pair_report(counts: DataFrame, path: str) -> DataFrame:
    ranked = global_rank(counts, PAIR_ORDER)
    csv_files.write_bigram_counts_csv(ranked, path, mode="overwrite")
    return ranked.select("name", "following_name", "type", "following_type", "count", "rank")


def bigram_frequency_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quick pair counts over all sessions, ranked rarest first and exported
    as CSV (``bigram_counts/``) with the pair written as a JSON array."""
    out = _out(spark, out, "bigram-frequency-report")
    counts = fq.bigram_counts(results._events(spark, folder))
    return _pair_report(counts, os.path.join(out, "bigram_counts"))


def cleaned_bigram_frequency_report(spark: SparkSession, folder: str,
                                    out: str | None = None) -> DataFrame:
    """Quick pair counts ignoring SHIFT, ranked rarest first and exported as
    CSV (``cleaned_bigram_counts/``) with the pair written as a JSON array."""
    out = _out(spark, out, "cleaned-bigram-frequency-report")
    counts = fq.cleaned_bigram_counts(results._events(spark, folder))
    return _pair_report(counts, os.path.join(out, "cleaned_bigram_counts"))


def write_counts_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export cleaned pair counts rarest first and read the file set back:
    rank (line order from 1), bigram, type, following_type, count."""
    out = _out(spark, out, "cleaned-bigram-csv")
    path = os.path.join(out, "cleaned_bigram_counts")
    counts = fq.cleaned_bigram_counts(results._events(spark, folder))
    csv_files.write_bigram_counts_csv(global_rank(counts, PAIR_ORDER), path, mode="overwrite")
    return csv_files.read_bigram_counts_csv(spark, path)


def write_key_counts_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export key counts rarest first, each line numbered from 0 in an unnamed
    column, and read the file set back: row_index, normalized_name, type, count."""
    path = os.path.join(_out(spark, out, "key-counts-csv"), "key_counts")
    ranked = fq.order_by_count(fq.key_counts(results._events(spark, folder)), ["normalized_name"])
    csv_files.write_key_counts_csv(ranked, path, mode="overwrite", index=True)
    return csv_files.read_indexed_key_counts_csv(spark, path)


# ---- layouts and combos -------------------------------------------------------------

def combo_ranking_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate all layouts, rank each valid layout's playable combos and
    export them per layout.

    Writes ``rejected_layouts/`` (layout_id, status of every invalid layout)
    and ``combos/layout_id=<id>/`` (CSV in rank order). Returns the ranking,
    read back from a Parquet copy so the ranking is computed once.
    """
    out = _out(spark, out, "combo-ranking")
    layouts = tables.load(spark, folder, "layouts")
    (lsrc.load_layouts(layouts).where(F.col("status") != lsrc.OK)
     .write.mode("overwrite").parquet(os.path.join(out, "rejected_layouts")))
    ranked = _write_parquet(results.rank_combos(spark, folder), os.path.join(out, "ranked"))
    csv_files.write_combos_csv(ranked, os.path.join(out, "combos"), mode="overwrite")
    return ranked


def write_combos_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export every layout's ranked combos as CSV and read them back with the
    layout_id and rank of each line."""
    out = _out(spark, out, "combos-csv")
    path = os.path.join(out, "combos")
    csv_files.write_combos_csv(results.rank_combos(spark, folder), path, mode="overwrite")
    return csv_files.read_combos_csv(spark, path)


def _followed(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Counts of each key and its quick successor without SHIFT, kept as a table: all that the comparisons need of the log."""
    return _write_parquet(followed_counts(ev.drop_keys(results._events(spark, folder))), path)


def layout_scorecard_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compare all valid layouts by the finger work that the whole log would take on each.

    The log is parsed once, into ``followed/``; the scorecard is written to ``scorecard/``.
    """
    out = _out(spark, out, "layout-scorecard")
    layouts = tables.load(spark, folder, "layouts")
    typed = cmp.typed_keys(lay.layout_keys(layouts), lsrc.fingers_table(layouts))
    card = cmp.layout_scorecard(_followed(spark, folder, os.path.join(out, "followed")), typed, lsrc.valid_layouts(layouts))
    return _write_parquet(card, os.path.join(out, "scorecard"))


def combo_assignment_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Propose a combo set per layout: the most typed keys that it lacks get its
    easiest combos. Written to ``assignment/``."""
    out = _out(spark, out, "combo-assignment")
    keys = lay.layout_keys(tables.load(spark, folder, "layouts"))
    assigned = cmp.assign_combos(fq.key_counts(results._events(spark, folder)), keys, results.rank_combos(spark, folder))
    return _write_parquet(assigned, os.path.join(out, "assignment"))


def layout_improvement_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Swap the labels of every valid layout, two at a time and the best swap
    first, until no swap lowers the effort of the logged typing. Written to ``improved/``."""
    out = _out(spark, out, "layout-improvement")
    layouts = tables.load(spark, folder, "layouts")
    better = cmp.improved_layouts(_followed(spark, folder, os.path.join(out, "followed")),
                                  lay.layout_keys(layouts), lsrc.fingers_table(layouts))
    return _write_parquet(better, os.path.join(out, "improved"))


def _heat_map_outputs(spark: SparkSession, folder: str, weighted: DataFrame, out: str) -> DataFrame:
    layouts = tables.load(spark, folder, "layouts")
    keys = lay.layout_keys(layouts)
    heat = _write_parquet(lay.edge_heat(weighted), os.path.join(out, "edges"))
    lay.node_positions(keys).write.mode("overwrite").parquet(os.path.join(out, "vertices"))
    lay.weight_range(heat, lsrc.valid_layouts(layouts)).write.mode("overwrite").parquet(
        os.path.join(out, "weight_range"))
    return heat


def adjacency_heat_map_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Adjacency edges of every valid layout weighted by two-way letter pair
    counts of the log and scaled to heat; the vertex table and the weight
    range per layout are written beside them (``vertices/``,
    ``weight_range/``)."""
    out = _out(spark, out, "adjacency-heat-map")
    weighted = results.weight_adjacency(spark, folder)
    return _heat_map_outputs(spark, folder, weighted, out)


def exported_heat_map_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The heat map of ``adjacency_heat_map_job`` weighted instead by the
    two-way letter pair counts of all exported bigram count files."""
    out = _out(spark, out, "exported-heat-map")
    per_file = results.bigram_export_import_job(spark, folder)
    total = per_file.groupBy("key1", "key2").agg(F.sum("count").cast("long").alias("count"))
    weighted = lay.weight_adjacency(results.layout_adjacency(spark, folder), total)
    return _heat_map_outputs(spark, folder, weighted, out)


# ---- keymaps --------------------------------------------------------------------------

def keymap_combo_extraction_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Extract bound combos of every keymap with a status per row
    (``extracted/``), resolve the well-formed ones to keys and return each
    keymap's combo graph (also written, ``combo_graph/``)."""
    out = _out(spark, out, "keymap-combos")
    detail = _write_parquet(
        km.extract_combos_detail(tables.load(spark, folder, "keymaps"),
                                 tables.load(spark, folder, "layouts")),
        os.path.join(out, "extracted_detail"))
    detail.select(*km.EXTRACT_COLUMNS).write.mode("overwrite").parquet(os.path.join(out, "extracted"))
    graph = km.combo_graph_from(km.resolved_combos(detail)).select(
        "keymap_id", "layout_id", "key1", "key2", "binding", "n_bound")
    return _write_parquet(graph, os.path.join(out, "combo_graph"))


def combo_misfire_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Find bound combos that ordinary typing triggers, from the sessions that use
    each keymap. Written to ``misfires/``."""
    out = _out(spark, out, "combo-misfires")
    found = km.combo_misfires(results.combo_graph(spark, folder), results._events(spark, folder),
                              tables.load(spark, folder, "capture_sessions"))
    return _write_parquet(found, os.path.join(out, "misfires"))


# ---- batch ingest -------------------------------------------------------------------

EVENT_TABLE_COLUMNS = ("session", "line_no", "event_us", "name", "normalized_name", "type")


def ingest_keypress_log(log: DataFrame, out: str) -> DataFrame:
    """Write the enriched events of ``log`` to ``out/corrupt=false`` and its
    malformed lines to ``out/corrupt=true``, in one pass over the log.

    Every line lands in exactly one of the two. A rerun replaces both. Returns
    the events table; ``read_quarantine`` reads the malformed lines.
    """
    events = ev.keypress_events(log.select("session_file", "line_no", "line"), "line")
    rows = events.select(*EVENT_TABLE_COLUMNS, F.when(F.col("corrupt"), F.col("line")).alias("line"), "corrupt")
    with open_side_by_side(log.sparkSession, 2):
        rows.write.mode("overwrite").partitionBy("corrupt").parquet(out)
    return _ingested(log.sparkSession, out).where("NOT corrupt").select(*EVENT_TABLE_COLUMNS)


def _ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(
        "session string, line_no long, event_us long, name string, normalized_name string, type string, "
        "line string, corrupt boolean").parquet(out)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines (session, line_no, line) that ``ingest_keypress_log`` set apart."""
    return _ingested(spark, out).where("corrupt").select("session", "line_no", "line")


def keypress_batch_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the whole keypress log of ``folder`` into an events table and
    a quarantine of malformed lines."""
    out = _out(spark, out, "keypress-ingest")
    return ingest_keypress_log(tables.load(spark, folder, "keypress_log"), out)
