"""Layout geometry: key positions, adjacency edges, edge weights and heat.

Every table here is keyed by layout_id, and every join between layout tables
includes it, so the work stays linear in the number of layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typelens.sources.layouts import grid_chars, valid_layouts

# Neighbour offsets (row, column): right, lower, lower-right, lower-left.
# Each undirected edge is produced once, from its upper or left end.
NEIGHBOUR_OFFSETS = ((0, 1), (1, 0), (1, 1), (1, -1))


def layout_keys(layouts: DataFrame) -> DataFrame:
    """layout_id, pos, key_row, key_col, key for every label of each valid layout.

    pos = key_row x width + key_col; labels are single code points.
    """
    rows = valid_layouts(layouts).select(
        "layout_id", "width", F.posexplode("key_rows").alias("key_row", "row"))
    cells = rows.select(
        "layout_id", "width", "key_row",
        F.posexplode(grid_chars(F.col("row"))).alias("key_col", "key"))
    return cells.select(
        "layout_id",
        (F.col("key_row") * F.col("width") + F.col("key_col")).cast("int").alias("pos"),
        F.col("key_row").cast("int").alias("key_row"),
        F.col("key_col").cast("int").alias("key_col"),
        "key")


def layout_adjacency(keys: DataFrame) -> DataFrame:
    """layout_id, key1, key2: each physically adjacent pair once, no wrap-around.

    Each key proposes its four forward neighbour cells; an equi-join on
    (layout_id, row, column) keeps the cells that exist.
    """
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for dr, dc in NEIGHBOUR_OFFSETS])
    proposed = keys.select(
        "layout_id", F.col("key").alias("key1"),
        F.inline(offsets), "key_row", "key_col"
    ).select("layout_id", "key1",
             (F.col("key_row") + F.col("dr")).alias("n_row"),
             (F.col("key_col") + F.col("dc")).alias("n_col"))
    cells = keys.select("layout_id", F.col("key_row").alias("n_row"),
                        F.col("key_col").alias("n_col"), F.col("key").alias("key2"))
    return proposed.join(cells, ["layout_id", "n_row", "n_col"]).select("layout_id", "key1", "key2")


def weight_adjacency(edges: DataFrame, symmetric_counts: DataFrame,
                     counts_bounded: bool = False) -> DataFrame:
    """Edges with ``weight``: the two-way count whose (key1, key2) equals the
    edge's labels exactly; null when no count matches, never 0.

    ``counts_bounded`` marks counts proven small (letter pairs: at most
    26 x 26 rows), which are then broadcast; otherwise the planner decides
    from measured sizes.
    """
    counts = symmetric_counts.select("key1", "key2", F.col("count").alias("weight"))
    if counts_bounded:
        counts = F.broadcast(counts)
    return edges.join(counts, ["key1", "key2"], "left").select("layout_id", "key1", "key2", "weight")


def weight_range(weighted: DataFrame, layouts_ok: DataFrame) -> DataFrame:
    """layout_id, min_weight, max_weight, n_weighted for every valid layout
    (``layouts_ok`` lists their ids); nulls and 0 when nothing is weighted."""
    stats = (weighted.groupBy("layout_id")
             .agg(F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight"),
                  F.count("weight").alias("n_weighted")))
    return (layouts_ok.select("layout_id").join(stats, "layout_id", "left")
            .select("layout_id", "min_weight", "max_weight",
                    F.coalesce(F.col("n_weighted"), F.lit(0)).cast("long").alias("n_weighted")))


def edge_heat(weighted: DataFrame, group_cols=("layout_id",)) -> DataFrame:
    """Add ``heat`` = (weight - min) / (max - min) over the weighted edges of the
    same layout; null for unweighted edges and when max equals min."""
    w = Window.partitionBy(*group_cols)
    lo, hi = F.min("weight").over(w), F.max("weight").over(w)
    heat = F.when(hi != lo, (F.col("weight") - lo).cast("double") / (hi - lo).cast("double"))
    return weighted.withColumn("heat", F.when(F.col("weight").isNotNull(), heat))


def node_positions(keys: DataFrame, scale: int = 1) -> DataFrame:
    """layout_id, key, x, y drawing coordinates: x = column, y = -row, scaled."""
    return keys.select("layout_id", "key",
                       (F.col("key_col") * scale).cast("int").alias("x"),
                       (-F.col("key_row") * scale).cast("int").alias("y"))
