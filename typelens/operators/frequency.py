"""Key and quick-pair frequency tables.

Counting is a hash aggregate with map-side partial counts, so a hot key
(SPACE, E) never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typelens.defaults import CLEANED_DROP, FOLLOWUP_US, SEQUENCE_SLICE_US
from typelens.operators.events import drop_keys
from typelens.operators.ranking import global_rank
from typelens.operators.sequence import quick_pairs

PAIR_KEYS = ["name", "following_name"]


def total_keypresses(events: DataFrame) -> DataFrame:
    """One row, ``n``: every event, corrupt lines and repeated rows included."""
    return events.agg(F.count(F.lit(1)).alias("n"))


def key_counts(events: DataFrame) -> DataFrame:
    """normalized_name, type, count: presses per normalized key (null is a group).

    The class is a function of the name, so grouping by it too changes no
    group and keeps every aggregate buffer fixed-width: a hash aggregate
    with partial counts, never a sort of the events.
    """
    return events.groupBy("normalized_name", "type").agg(F.count(F.lit(1)).alias("count"))


def order_by_count(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``: ascending count, ties by ``keys`` in code point order, nulls first."""
    return global_rank(counts, ["count", *keys])


def non_letter_counts(counts: DataFrame) -> DataFrame:
    """Key counts of non-letter keys with their rarest-first rank among themselves."""
    return order_by_count(counts.where(F.col("type") != "LETTER"), ["normalized_name"])


def pair_counts(pairs: DataFrame) -> DataFrame:
    """name, following_name, type, following_type, count of quick pairs."""
    return (pairs.groupBy(*PAIR_KEYS, "type", "following_type")
            .agg(F.count(F.lit(1)).alias("count")))


def bigram_counts(events: DataFrame, followup_us: int = FOLLOWUP_US,
                  slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Counts of every ordered quick pair over all sessions."""
    return pair_counts(quick_pairs(events, followup_us, slice_us))


def cleaned_pairs(events: DataFrame, drop=CLEANED_DROP, followup_us: int = FOLLOWUP_US,
                  slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Quick pairs formed after removing SHIFT (and null names) from the events,
    so ``T, SHIFT, H`` pairs T with H, the gap measured from T to H."""
    return quick_pairs(drop_keys(events, drop), followup_us, slice_us)


def cleaned_bigram_counts(events: DataFrame, drop=CLEANED_DROP, followup_us: int = FOLLOWUP_US,
                          slice_us: int = SEQUENCE_SLICE_US) -> DataFrame:
    """Quick pair counts ignoring SHIFT; not obtainable by filtering bigram_counts."""
    return pair_counts(cleaned_pairs(events, drop, followup_us, slice_us))


def letter_bigrams(counts: DataFrame) -> DataFrame:
    """name, following_name, count of pairs whose keys are both letters (at most 676)."""
    return (counts.where((F.col("type") == "LETTER") & (F.col("following_type") == "LETTER"))
            .select(*PAIR_KEYS, "count"))


def mirror_pairs(letter_counts: DataFrame) -> DataFrame:
    """key1, key2, count in lower case, each pair stacked with its reversal.

    One pass over the input: each row emits both orientations.
    """
    k1, k2 = F.lower(F.col("name")), F.lower(F.col("following_name"))
    both = F.array(F.struct(k1.alias("key1"), k2.alias("key2"), F.col("count").alias("count")),
                   F.struct(k2.alias("key1"), k1.alias("key2"), F.col("count").alias("count")))
    return letter_counts.select(F.inline(both))


def symmetric_pair_counts(letter_counts: DataFrame) -> DataFrame:
    """key1, key2, count = n(a,b) + n(b,a); 2 n(a,a) for a repeated key."""
    return (mirror_pairs(letter_counts).groupBy("key1", "key2")
            .agg(F.sum("count").cast("long").alias("count")))
