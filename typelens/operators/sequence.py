"""Following-key links and quick pairs within capture sessions.

A session can run for months (an always-on kiosk holds a large share of all
presses), so the sequence is never windowed over a whole session. Events are
cut into fixed time slices of one session; each slice is ordered in its own
window partition. The first event of the next non-empty slice is appended to
each slice as a sentinel row, so the last event of a slice still finds its
successor without a join. Slices spread a hot session over all tasks, and
the sentinel table holds one row per non-empty slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typelens.defaults import FOLLOWUP_US, SEQUENCE_SLICE_US

# Lines of a session whose untimed events are handled together.
UNTIMED_BLOCK = 65_536


def with_following_key(events: DataFrame, slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Attach following_us, following_name, following_type and gap_us.

    Within a session, timed events are ordered by (event_us, line_no); events
    with null event_us take no part and get nulls, as does the last timed
    event of each session. Other input columns pass through.

    Events are linked within their slice first. The last event of a slice
    takes the head of the next non-empty slice, from a table of slice heads
    (one row per slice, marked by the same slice window) joined back on
    (session, slice). The per-slice table is small next to the events; the
    join never moves the events a second time.

    The events are shuffled once, explicitly on (session, slice): the event
    window and the head window read the same exchange, so the log is parsed
    and shuffled once, and the join on plain (session, slice) equality keeps
    that partitioning and moves only the heads. The log's file name is
    always filled; a row without one would get no link across slices.
    """
    cols = events.columns
    # Untimed events get slices of their own by line, before all timed ones.
    untimed = F.lit(-(1 << 60)) + F.floor(F.col("line_no") / F.lit(UNTIMED_BLOCK)).cast("long")
    sliced = events.withColumn(
        "_slice", F.coalesce(F.floor(F.col("event_us") / F.lit(slice_us)).cast("long"), untimed)
    ).repartition("session", "_slice")
    in_slice = Window.partitionBy("session", "_slice").orderBy("event_us", "line_no")
    carried = F.struct("event_us", "normalized_name", "type")
    linked = (sliced
              .withColumn("_nxt", F.lead(carried).over(in_slice))
              .withColumn("_is_head", F.lag(F.lit(True), 1, False).over(in_slice) == F.lit(False)))

    # One head row per slice, read from the same windowed rows; the head of
    # the untimed rows' partition leads to nothing that is used.
    heads = linked.where(F.col("_is_head")).select("session", "_slice", carried.alias("_head"))
    by_slice = Window.partitionBy("session").orderBy("_slice")
    next_head = (heads
                 .select(F.col("session").alias("_h_session"), F.col("_slice").alias("_prev_slice"),
                         F.lead("_head").over(by_slice).alias("_next_head"))
                 .where(F.col("_next_head").isNotNull()))

    joined = linked.join(next_head, (F.col("session") == F.col("_h_session"))
                         & (F.col("_slice") == F.col("_prev_slice")), "left")
    timed_row = F.col("event_us").isNotNull()
    nxt = F.when(timed_row, F.coalesce(F.col("_nxt"), F.col("_next_head")))
    out = (joined.withColumn("_f", nxt)
           .withColumn("following_us", F.col("_f.event_us"))
           .withColumn("following_name", F.col("_f.normalized_name"))
           .withColumn("following_type", F.col("_f.type"))
           .withColumn("gap_us", F.col("following_us") - F.col("event_us")))
    return out.select(*cols, "following_us", "following_name", "following_type", "gap_us")


def _linked_slices(events: DataFrame, followup_us: int, slice_us: int,
                   extra: tuple = (), untimed_block: int | None = None):
    """Timed events in (session, slice) windows with their successor ``_nxt``.

    Events of the first ``followup_us`` of a slice are copied into the
    previous slice as ``_sentinel`` rows, so the last event of a slice
    finds its successor when that successor can be quick. Returns the rows
    (sentinels included) and the window they were ordered in.

    With ``untimed_block``, events with null event_us are kept too, in
    windows of their own per block of that many lines (``_ublock``, null
    for timed rows); their successor is never quick.
    """
    if followup_us > slice_us:
        raise ValueError("the slice must be at least as wide as the pair threshold")
    kept = events if untimed_block is not None else events.where(F.col("event_us").isNotNull())
    timed = kept.select("session", "event_us", "line_no", "normalized_name", "type", *extra,
                        F.floor(F.col("event_us") / F.lit(slice_us)).cast("long").alias("_slice"))
    early = (F.col("event_us") - F.col("_slice") * F.lit(slice_us)) < F.lit(followup_us)
    copies = F.when(early, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed = (timed.select("*", F.explode(copies).alias("_sentinel"))
              .withColumn("_slice", F.col("_slice") - F.col("_sentinel").cast("long")))
    keys = ["session", "_slice"]
    if untimed_block is not None:
        placed = placed.withColumn("_ublock", F.when(
            F.col("event_us").isNull(), F.floor(F.col("line_no") / F.lit(untimed_block)).cast("long")))
        keys.append("_ublock")
    in_slice = Window.partitionBy(*keys).orderBy("event_us", "line_no", "_sentinel")
    nxt = F.lead(F.struct("event_us", "normalized_name", "type")).over(in_slice)
    return placed.withColumn("_nxt", nxt), in_slice


def with_quick_successor(events: DataFrame, extra: tuple = (), followup_us: int = FOLLOWUP_US,
                         slice_us: int = SEQUENCE_SLICE_US, untimed_block: int = UNTIMED_BLOCK) -> DataFrame:
    """Every event, timed or not, with ``quick_next``: whether the next timed
    event of its session follows less than ``followup_us`` later, that is,
    whether the event opens a quick pair.

    Columns: session, event_us, line_no, the ``extra`` columns, quick_next,
    and the grouping columns _slice and _ublock; the rows come clustered on
    (session, _slice, _ublock), so per-session totals can be reduced per
    group in place and only one row per group shuffled on.
    """
    placed, _ = _linked_slices(events, followup_us, slice_us, extra, untimed_block)
    quick = F.coalesce((F.col("_nxt.event_us") - F.col("event_us")) < F.lit(followup_us), F.lit(False))
    return (placed.where(~F.col("_sentinel"))
            .select("session", "event_us", "line_no", *extra, quick.alias("quick_next"),
                    "_slice", "_ublock"))


def quick_pairs(events: DataFrame, followup_us: int = FOLLOWUP_US,
                slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Consecutive events of a session whose gap is below ``followup_us``.

    A gap of exactly the threshold is out, zero is in. Columns: session,
    event_us, following_us, gap_us, name, following_name, type,
    following_type, where the names are normalized names.

    A quick pair never spans more than ``followup_us``, so the successor of
    a slice's last event matters only when it lies in the first
    ``followup_us`` of the next slice. Such early events are copied into the
    previous slice as sentinels: one pass over the events, one shuffle on
    (session, slice), and no aggregate to find the next slice's first event.
    """
    placed, _ = _linked_slices(events, followup_us, slice_us)
    linked = placed.where(~F.col("_sentinel"))
    gap = F.col("_nxt.event_us") - F.col("event_us")
    return (linked.where(gap < F.lit(followup_us))
            .select("session", "event_us", F.col("_nxt.event_us").alias("following_us"),
                    gap.alias("gap_us"), F.col("normalized_name").alias("name"),
                    F.col("_nxt.normalized_name").alias("following_name"), "type",
                    F.col("_nxt.type").alias("following_type")))


def quick_runs(events: DataFrame, keys: int, followup_us: int = FOLLOWUP_US,
               slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Every run of ``keys`` events in direct succession in a session, each less
    than ``followup_us`` after the one before. Runs overlap; a line collected
    twice counts once.

    Columns: session, names (the normalized names in typed order), and first
    and second, which place the run's first two events in their session.

    A run spans less than (keys - 1) x ``followup_us``, so the events of that
    first part of a slice are copied into the slice before, where runs that
    cross the border end. One shuffle on (session, slice) finds them all.
    """
    reach_us = (keys - 1) * followup_us
    if reach_us > slice_us:
        raise ValueError("the slice must be at least as wide as a run can last")
    timed = (events.where(F.col("event_us").isNotNull())
             .select("session", F.struct("event_us", "line_no").alias("at"), "normalized_name",
                     F.floor(F.col("event_us") / F.lit(slice_us)).cast("long").alias("_slice")))
    early = (F.col("at.event_us") - F.col("_slice") * F.lit(slice_us)) < F.lit(reach_us)
    copies = F.when(early, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    placed = (timed.select("*", F.explode(copies).alias("_sentinel"))
              .withColumn("_slice", F.col("_slice") - F.col("_sentinel").cast("long")))
    in_slice = Window.partitionBy("session", "_slice").orderBy("at")
    once = (placed.withColumn("_again", F.lag("at").over(in_slice).eqNullSafe(F.col("at")))
            .where(~F.col("_again")))
    names, times = [F.col("normalized_name")], [F.col("at.event_us")]
    for k in range(1, keys):
        once = once.withColumn(f"_next{k}", F.lead(F.struct("at", "normalized_name"), k).over(in_slice))
        names.append(F.col(f"_next{k}.normalized_name"))
        times.append(F.col(f"_next{k}.at.event_us"))
    quick = ~F.col("_sentinel")
    for before, after in zip(times, times[1:]):
        quick &= (after - before) < F.lit(followup_us)
    return once.where(quick).select("session", F.array(*names).alias("names"), F.col("at").alias("first"),
                                    F.col("_next1.at").alias("second"))


def followed_counts(events: DataFrame, followup_us: int = FOLLOWUP_US,
                    slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """name, following_name, count: how often each key was pressed and which key
    followed quickly, null for none.

    Summed over following_name these are the key counts, untimed events
    included; without the nulls they are the quick pair counts. So both
    come from one pass over the log.
    """
    placed, _ = _linked_slices(events, followup_us, slice_us, untimed_block=UNTIMED_BLOCK)
    following = F.when(F.col("_nxt.event_us") - F.col("event_us") < F.lit(followup_us), F.col("_nxt.normalized_name"))
    return (placed.where(~F.col("_sentinel"))
            .groupBy(F.col("normalized_name").alias("name"), following.alias("following_name"))
            .agg(F.count(F.lit(1)).alias("count")))


def typing_bursts(events: DataFrame, followup_us: int = FOLLOWUP_US,
                  slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Maximal runs of a session's timed events linked by quick gaps.

    Each timed event belongs to exactly one burst; a press with no quick
    neighbour is a burst of one. Columns: session, start_us, end_us, presses.

    A burst ends at an event without a quick successor. Inside a slice the
    count of earlier ends numbers the burst pieces, which are reduced in
    place (the data is already clustered by session and slice). Only the
    piece that opens a slice and the piece still open at its end can belong
    to a burst that crosses a slice border; those, at most two per slice,
    are stitched in order per session and reduced again.
    """
    placed, in_slice = _linked_slices(events, followup_us, slice_us)
    quick_next = (F.col("_nxt.event_us") - F.col("event_us")) < F.lit(followup_us)
    is_end = (~F.col("_sentinel")) & ~F.coalesce(quick_next, F.lit(False))
    earlier = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    numbered = (placed.withColumn("_end", is_end)
                .withColumn("_piece", F.coalesce(F.sum(F.col("_end").cast("long")).over(earlier), F.lit(0)))
                .where(~F.col("_sentinel")))
    pieces = numbered.groupBy("session", "_slice", "_piece").agg(
        F.min("event_us").alias("start_us"), F.max("event_us").alias("end_us"),
        F.count(F.lit(1)).alias("presses"), F.max(F.col("_end")).alias("_closed"))

    whole = pieces.where(F.col("_closed") & (F.col("_piece") > 0))
    border = pieces.where(~F.col("_closed") | (F.col("_piece") == 0))
    by_session = Window.partitionBy("session").orderBy("_slice", "_piece")
    opens = F.when(F.lag("_closed").over(by_session) == F.lit(False), 0).otherwise(1)
    chained = (border.withColumn("_opens", opens)
               .withColumn("_burst", F.sum("_opens").over(
                   by_session.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    stitched = chained.groupBy("session", "_burst").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
        F.sum("presses").alias("presses"))
    cols = ["session", "start_us", "end_us", F.col("presses").cast("long").alias("presses")]
    return whole.select(*cols).unionByName(stitched.select(*cols))
