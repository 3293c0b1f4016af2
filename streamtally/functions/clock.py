"""Time bucketing with integer arithmetic on epoch milliseconds, independent of the session time zone."""

import time

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, pmod, struct

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

GRAIN_DURATIONS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}


def now_ms() -> int:
    """Return the current wall-clock time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def period_start(timestamp_ms: Column, duration_ms: int) -> Column:
    """Round a timestamp down to the start of its period."""
    if duration_ms <= 0:
        raise ValueError(f"a period must have a positive length, not {duration_ms} ms")
    return timestamp_ms - pmod(timestamp_ms, lit(duration_ms))


def batch_time(arrival_ms: Column, interval_s: int) -> Column:
    """Return the trigger time of a record's batch: the first multiple of the interval after its arrival."""
    interval_ms = interval_s * SECOND_MS
    return period_start(arrival_ms, interval_ms) + interval_ms


def explode_periods(timestamp_ms: Column, *grains: str) -> Column:
    """Generate one ``grain`` and ``period_ms`` row for each given key of ``GRAIN_DURATIONS_MS``."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start(timestamp_ms, GRAIN_DURATIONS_MS[grain]).alias("period_ms"),
        )
        for grain in grains
    )
    return inline(array(*periods))
