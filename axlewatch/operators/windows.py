"""Event-time windows per vehicle and their scores, for batch and streaming input."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, pandas_udf, struct, when

from axlewatch.functions.measures import (
    NOMINAL_RANGES,
    VIBRATION_LIMIT,
    has_finite_inputs,
    rule_score,
)
from axlewatch.schemas import MEANS, MEASURES

# The live job's window duration, slide interval and watermark delay.
WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
LATENESS_SECONDS = 10

ScoringRule = Callable[[str, str, str], Column]
"""Takes the names of the mean temperature, vibration and rpm columns and returns a score."""


def vibration_rule(avg_temp: str, avg_vib: str, avg_rpm: str) -> Column:
    """Return 1.0 if the mean vibration exceeds the limit, else 0.0. This is the default rule."""
    return rule_score(avg_vib)


def peak_load_rule(avg_temp: str, avg_vib: str, avg_rpm: str) -> Column:
    """Return the highest ratio of any mean to its limit, or null unless all three are finite."""
    peak_load = greatest(
        col(avg_temp) / NOMINAL_RANGES["temperature"][1],
        col(avg_vib) / VIBRATION_LIMIT,
        col(avg_rpm) / NOMINAL_RANGES["rpm"][1],
    )
    return when(has_finite_inputs((avg_temp, avg_vib, avg_rpm)), peak_load)


def pandas_rule(score_fn: Callable[[pd.DataFrame], pd.Series]) -> ScoringRule:
    """Wrap a pandas function over `avg_temp`, `avg_vib` and `avg_rpm` columns as a scoring rule."""

    @pandas_udf("double")
    def score_batch(means: pd.DataFrame) -> pd.Series:
        return pd.Series(score_fn(means), dtype="float64")

    def rule(*names: str) -> Column:
        return score_batch(
            struct(*[col(name).alias(mean) for name, mean in zip(names, MEANS)])
        )

    return rule


def window_means(
    readings: DataFrame,
    *aggregates: Column,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Compute means, a `readings` count and extra aggregates per vehicle and event-time window."""
    window = F.window("event_time", f"{seconds} seconds", f"{slide_seconds} seconds")
    means = [
        avg(name).alias(mean) for name, mean in zip(MEASURES, MEANS) if name in measures
    ]
    return readings.groupBy("vehicle_id", window).agg(
        *means, count("*").alias("readings"), *aggregates
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end`."""
    return windows.select(
        "vehicle_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *windows.drop("vehicle_id", "window").columns,
    )


def scored_windows(
    readings: DataFrame,
    rule: ScoringRule = vibration_rule,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
) -> DataFrame:
    """Compute each vehicle's window means and add an `anomaly_score` using `rule`."""
    means = with_window_bounds(
        window_means(readings, seconds=seconds, slide_seconds=slide_seconds)
    )
    return means.withColumn("anomaly_score", rule(*MEANS).cast("double"))


def vibration_windows(readings: DataFrame) -> DataFrame:
    """Compute the live job's windows with only `avg_vib`, for readings with no other measure."""
    return with_window_bounds(window_means(readings, measures=("vibration",)))
