"""One-minute-ahead forecasts of each topic's record count.

The model is ``level + gain * season``. The level is the mean over the last cycle, the season is the mean
deviation from the level at the same phase of earlier cycles, and the gain is fitted by least squares. A model
is fitted for every cycle length, and the one with the lowest recent error is selected. Every window ends at
the previous minute, so forecasts have no look-ahead bias.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    reverse,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from streamtally.functions.clock import MINUTE_MS, period_start
from streamtally.workspace import materialize


@dataclass(frozen=True)
class ForecastWindows:
    """Model window sizes: the maximum cycle length, the cycles averaged per season, and the fitting window."""

    longest_cycle_minutes: int = 30
    season_cycles: int = 4
    fitted_minutes: int = 60

    @property
    def memory_minutes(self) -> int:
        """Maximum lookback of a forecast. Cycle selection depends on past gains, which depend on past seasons."""
        return (
            2 * self.fitted_minutes
            + (self.season_cycles + 1) * self.longest_cycle_minutes
        )


def count_records_per_minute(records: DataFrame) -> DataFrame:
    """Return ``record_count`` per topic and ``minute_ms``, omitting minutes with no records."""
    minute = period_start(col("ts_ms"), MINUTE_MS).alias("minute_ms")
    return records.groupBy("topic", minute).agg(count("*").alias("record_count"))


def _fill_idle_minutes(volumes: DataFrame, first_ms: int, last_ms: int) -> DataFrame:
    minutes = sequence(
        *(lit(value_ms).cast("long") for value_ms in (first_ms, last_ms, MINUTE_MS))
    )
    time_grid = (
        volumes.select("topic")
        .distinct()
        .select("topic", explode(minutes).alias("minute_ms"))
    )
    return time_grid.join(volumes, ["topic", "minute_ms"], "left").fillna(
        0, ["record_count"]
    )


def _with_levels(series: DataFrame, windows: ForecastWindows) -> DataFrame:
    """Return one row per minute and ``cycle`` length, with ``level``, the mean observed count over the last cycle."""
    lookback_window = (
        Window.partitionBy("topic")
        .orderBy("minute_ms")
        .rowsBetween(-windows.longest_cycle_minutes, -1)
    )
    last_cycle = F.slice("newest_first", 1, col("cycle"))
    level = try_divide(
        aggregate(last_cycle, lit(0.0), lambda acc, x: acc + x), size(last_cycle)
    )
    return (
        series.withColumn(
            "newest_first", reverse(collect_list("seen").over(lookback_window))
        )
        .withColumn(
            "cycle", explode(sequence(lit(1), lit(windows.longest_cycle_minutes)))
        )
        .select(*series.columns, "cycle", level.alias("level"))
    )


def _fit_cycles(levels: DataFrame, windows: ForecastWindows) -> DataFrame:
    """Add each cycle length's ``forecast`` and ``recent_error``, the sum of squared errors of its prior forecasts."""
    phase_window = Window.partitionBy(
        "topic", "cycle", pmod("minute_ms", col("cycle") * MINUTE_MS)
    )
    season_window = phase_window.orderBy("minute_ms").rowsBetween(
        -windows.season_cycles, -1
    )
    fit_window = (
        Window.partitionBy("topic", "cycle")
        .orderBy("minute_ms")
        .rowsBetween(-windows.fitted_minutes, -1)
    )

    season = col("season")
    deviation = col("seen") - col("level")
    gain = try_divide(
        F.sum(season * deviation).over(fit_window),
        F.sum(season * season).over(fit_window),
    )
    forecast = greatest(col("level") + coalesce(gain * season, lit(0.0)), lit(0.0))
    return (
        levels.withColumn("season", avg(deviation).over(season_window))
        .withColumn("forecast", forecast)
        .withColumn(
            "recent_error",
            F.sum(F.pow(col("seen") - col("forecast"), 2)).over(fit_window),
        )
    )


def forecast_volumes(
    records: DataFrame,
    tested_minutes: int = 30,
    ahead: bool = False,
    windows: ForecastWindows = ForecastWindows(),
) -> DataFrame:
    """Backtest the last ``tested_minutes`` of the log, returning each topic's ``record_count`` and ``forecast``.

    If ``ahead`` is true, also include the forecast for the minute after the log ends.
    """
    volumes = materialize(count_records_per_minute(records))
    first_ms, last_ms = (
        volumes.agg(F.min("minute_ms"), F.max("minute_ms")).fillna(0).first()
    )
    backtest_start_ms = last_ms - (tested_minutes - 1) * MINUTE_MS
    series_start_ms = min(
        max(first_ms, backtest_start_ms - windows.memory_minutes * MINUTE_MS),
        backtest_start_ms,
    )
    series = _fill_idle_minutes(volumes, series_start_ms, last_ms + ahead * MINUTE_MS)
    # Minutes before the start of the log are unobserved rather than idle. Leave them null so the model ignores them.
    observed_count = when(col("minute_ms") >= first_ms, col("record_count"))
    return (
        _fit_cycles(
            _with_levels(series.withColumn("seen", observed_count), windows), windows
        )
        .filter(col("minute_ms") >= backtest_start_ms)
        .groupBy("topic", "minute_ms", "record_count")
        .agg(min_by("forecast", struct("recent_error", "cycle")).alias("forecast"))
    )
