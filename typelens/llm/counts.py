"""Bounded pieces of unbounded tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, sent whole to all tasks of a join if they are ``most`` at most; else the join shuffles."""
    return F.broadcast(rows) if rows.count() <= most else rows


def commonest(counted: DataFrame, most: int) -> pa.Table:
    """At most ``most`` rows of ``counted`` with the highest ``n``; rows of equal n are in or out together."""
    sizes = counted.groupBy("n").count().toArrow()
    values, rows = sizes.column("n").to_numpy(), sizes.column("count").to_numpy()
    order = np.argsort(-values)
    fits = np.cumsum(rows[order]) <= most
    least = int(values[order][fits][-1]) if fits.any() else 2**62
    return counted.where(F.col("n") >= least).toArrow()
