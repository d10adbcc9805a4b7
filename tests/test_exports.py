"""Exported bigram files and CSV round trips."""

from pyspark.sql import functions as F
from typelens.operators.ranking import global_rank
from typelens.sources import csv_files


def test_global_rank_matches_a_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1000).alias("k"), F.col("id"))
    ranked = global_rank(df.repartition(9), ["k", "id"]).collect()
    by_rank = [(r.k, r.id) for r in sorted(ranked, key=lambda r: r.rank)]
    assert by_rank == sorted((r.k, r.id) for r in ranked)
    assert sorted(r.rank for r in ranked) == list(range(1, 5001))


def test_combos_round_trip_per_layout(spark, scratch):
    from typelens.operators import combos as cmb, layout as lay
    from typelens.sources.layouts import default_layout, fingers_table
    layouts = default_layout(spark, 3).unionByName(default_layout(spark, 4))
    ranked = cmb.rank_combos(cmb.distinct_finger_combos(
        cmb.combo_table(lay.layout_keys(layouts), fingers_table(layouts))))
    path = csv_files.write_combos_csv(ranked, f"{scratch}/combos")
    back = csv_files.read_combos_csv(spark, path)
    cols = ["layout_id", "rank"] + csv_files.COMBO_CSV_COLUMNS
    assert sorted(back.collect()) == sorted(ranked.select(*cols).collect())
