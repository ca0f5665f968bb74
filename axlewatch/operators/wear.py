"""Baseline deviations and trends in each vehicle's daily vibration.

Readings are first aggregated to one row per vehicle and day, so a vehicle's group size is bounded
by the number of days, regardless of how many readings it sends.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    median,
    pandas_udf,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from axlewatch.functions.clock import parse_local_date
from axlewatch.functions.measures import TOLERANCE, is_finite, snap_to_zero
from axlewatch.models.slopes import median_slope
from axlewatch.operators.relational import with_computed_columns

MIN_BASELINE_DAYS = 3


def daily_vibration(readings: DataFrame) -> DataFrame:
    """Compute `avg_vib_daily`, the mean finite vibration per non-null vehicle id and date."""
    valid_readings = readings.where(
        col("vehicle_id").isNotNull() & is_finite("vibration")
    )
    return (
        with_computed_columns(valid_readings, reading_date=parse_local_date())
        .where(col("reading_date").isNotNull())
        .groupBy("vehicle_id", "reading_date")
        .agg(avg("vibration").alias("avg_vib_daily"))
    )


def baseline_deviation(daily_means: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the z-score of each day's vibration against the vehicle's preceding calendar days."""
    baseline = (
        Window.partitionBy("vehicle_id")
        .orderBy(unix_date("reading_date"))
        .rangeBetween(-baseline_days, -1)
    )
    stddev = col("_spread")
    has_valid_baseline = (col("baseline_days") >= MIN_BASELINE_DAYS) & (
        stddev >= TOLERANCE
    )
    deviation = snap_to_zero(col("avg_vib_daily") - col("baseline_mean"))
    return (
        daily_means.withColumns(
            {
                "baseline_days": count("*").over(baseline).cast("int"),
                "baseline_mean": avg("avg_vib_daily").over(baseline),
                "_spread": stddev_samp("avg_vib_daily").over(baseline),
            }
        )
        .withColumn("z_score", when(has_valid_baseline, deviation / stddev))
        .drop("_spread")
    )


def wear_trend(daily_means: DataFrame) -> DataFrame:
    """Compute each vehicle's daily Theil-Sen vibration slope, robust to outliers and clock skew."""

    @pandas_udf("double")
    def fit_slope(day_numbers: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(map(median_slope, day_numbers, means), dtype=np.float64)

    point = struct(unix_date("reading_date").alias("day"), "avg_vib_daily")
    return (
        daily_means.groupBy("vehicle_id")
        .agg(
            count("*").alias("active_days"),
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            sort_array(collect_list(point)).alias("history"),
            median("avg_vib_daily").alias("median_daily_vib"),
        )
        .where(col("active_days") >= 2)
        .withColumn("vib_per_day", fit_slope("history.day", "history.avg_vib_daily"))
        .select(
            "vehicle_id",
            "active_days",
            "first_date",
            "last_date",
            snap_to_zero(col("vib_per_day")).alias("vib_per_day"),
            "median_daily_vib",
        )
    )
