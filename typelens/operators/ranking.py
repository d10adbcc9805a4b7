"""Dense 1-based ranks in a total order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typelens.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Add ``rank`` = 1, 2, ... over the whole DataFrame in ascending ``order_cols``
    (nulls first, strings by code point). Tables of more than two billion rows need ``rank_type`` "long".

    The rows are range-partitioned on the order and sorted inside each
    partition; a row's rank is its position in its partition plus the number
    of rows in all earlier partitions. Only the per-partition counts, one
    row per partition, are combined in one place. The partitioned rows are
    checkpointed to the shared checkpoint folder first, so both uses of them
    see the same partitions however the runtime re-plans shuffles.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_rid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    with_part = (ordered
                 .withColumn("_part", F.shiftright(F.col("_rid"), _INDEX_BITS))
                 .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_before"))
    ranked = with_part.join(F.broadcast(offsets), "_part")
    return (ranked
            .withColumn(rank_col, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx") + 1).cast(rank_type))
            .drop("_rid", "_part", "_idx", "_before"))


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` = 1, 2, ... within each group in ascending ``order_cols``."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w))
