"""Merge each vehicle's time spans into sessions and episodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    try_divide,
    unix_micros,
    when,
)

from axlewatch.functions.clock import DAY, MICROS_PER_SECOND, period_index
from axlewatch.functions.measures import (
    VIBRATION_LIMIT,
    finite_value,
    is_alert,
    is_finite,
)
from axlewatch.operators.windows import window_means, with_window_bounds

SESSION_GAP_SECONDS = 60


def merge_spans(
    spans: DataFrame,
    gap_seconds: int,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    alike: Sequence[str] = (),
) -> DataFrame:
    """Merge each vehicle's spans (`start`, `end`) that are at most `gap_seconds` apart.

    `alike` lists additional grouping columns; spans that differ in any of them are never merged.

    A span that starts later must also end later. The result includes `previous_end`, the end of
    the vehicle's previous merged span.

    Spans are merged within each day first. Only a day's first and last merged span can continue
    into another day, so their day key is set to null and they are merged in a second pass. This
    limits a group to one day of a vehicle's data, or two rows for each of its days.
    """
    aggregates = [
        *[F.sum(n).alias(n) for n in sums],
        *[F.max(n).alias(n) for n in maxima],
    ]
    by_day = spans.withColumns(
        {
            "_day": period_index("start", DAY),
            "previous_end": lit(None).cast("timestamp"),
        }
    )
    keys = ["vehicle_id", *alike, "_day"]
    next_start = lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    is_interior = col("previous_end").isNotNull() & next_start.isNotNull()
    daily_spans = _merge(by_day, keys, gap_seconds, aggregates)
    daily_spans = daily_spans.withColumn("_day", when(is_interior, col("_day")))
    return _merge(daily_spans, keys, gap_seconds, aggregates).drop("_day")


def _merge(
    df: DataFrame, keys: list[str], gap_seconds: int, aggregates: list[Column]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start")
    gap = unix_micros("start") - unix_micros("previous_end")
    session_id = count_if(gap > gap_seconds * MICROS_PER_SECOND).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("previous_end", coalesce("previous_end", lag("end").over(window)))
        .withColumn("_run", session_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            min_by("previous_end", "start").alias("previous_end"),
            *aggregates,
        )
        .drop("_run")
    )


def operating_sessions(
    readings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each vehicle's timestamped readings, splitting at gaps over `gap_seconds`."""
    vibration = finite_value("vibration")
    # No session can break inside a gap-length period, so each is reduced to one row map-side.
    periods = (
        readings.where(col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", period_index("event_time", gap_seconds))
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            count("*").alias("readings"),
            F.sum(vibration).alias("vibration_sum"),
            count(vibration).alias("vibration_count"),
            count_if(vibration > VIBRATION_LIMIT).alias("high_readings"),
        )
    )
    sums = ["readings", "vibration_sum", "vibration_count", "high_readings"]
    return merge_spans(periods, gap_seconds, sums).select(
        "vehicle_id",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        "readings",
        try_divide("vibration_sum", "vibration_count").alias("avg_vib"),
        "high_readings",
        (unix_micros("start") - unix_micros("previous_end")).alias("gap_before_us"),
    )


def episodes(windows: DataFrame) -> DataFrame:
    """Merge each vehicle's overlapping or adjacent alert windows into one row per fault."""
    alerts = windows.where(is_alert()).withColumnRenamed("avg_vib", "peak_avg_vib")
    return _merge_windows_into_episodes(
        alerts, "alert_windows", maxima=["peak_avg_vib"]
    )


def stuck_episodes(
    readings: DataFrame, min_readings: int = 5, min_seconds: int = 4
) -> DataFrame:
    """Find episodes in which a vehicle's vibration is stuck at one value, which would mask faults.

    A window is flat if its finite vibration readings are all equal, number at least `min_readings`
    and span at least `min_seconds`, which rules out duplicates of a single message. A different
    value starts a new episode.
    """
    event_micros = unix_micros("event_time")
    windows = window_means(
        readings.where(is_finite("vibration")),
        F.min("vibration").alias("lowest"),
        F.max("vibration").alias("stuck_at"),
        (F.max(event_micros) - F.min(event_micros)).alias("micros"),
        measures=(),
    )
    flat_windows = with_window_bounds(windows).where(
        (col("lowest") == col("stuck_at"))
        & (col("readings") >= min_readings)
        & (col("micros") >= min_seconds * MICROS_PER_SECOND)
    )
    return _merge_windows_into_episodes(
        flat_windows, "flat_windows", alike=["stuck_at"]
    )


def _merge_windows_into_episodes(
    windows: DataFrame,
    count_col: str,
    maxima: Sequence[str] = (),
    alike: Sequence[str] = (),
) -> DataFrame:
    spans = windows.where(col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        col("window_start").alias("start"),
        col("window_end").alias("end"),
        lit(1).alias(count_col),
        *maxima,
        *alike,
    )
    return merge_spans(spans, 0, [count_col], maxima, alike).select(
        "vehicle_id",
        col("start").alias("episode_start"),
        col("end").alias("episode_end"),
        count_col,
        *maxima,
        *alike,
    )
