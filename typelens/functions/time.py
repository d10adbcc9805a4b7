"""Time expressions on epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def epoch_seconds_to_us(seconds: Column) -> Column:
    """Epoch seconds (a double with up to six decimals) to whole microseconds.

    Rounds to the nearest microsecond; a plain cast would truncate values such
    as 1767226885.138353 that a double holds as ...138352.99. Null for times too
    large to count in microseconds.
    """
    return F.round(seconds * F.lit(1_000_000.0)).try_cast("long")


def hour_start_us(event_us: Column) -> Column:
    """Start of the UTC hour holding ``event_us``, in microseconds."""
    return F.floor(event_us / F.lit(HOUR_US)).cast("long") * F.lit(HOUR_US)
