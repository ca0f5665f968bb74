"""Aggregates per vehicle and day, and their roll-ups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    grouping,
    lit,
    trunc,
    try_divide,
    when,
)

from axlewatch.functions.clock import parse_local_date
from axlewatch.functions.measures import finite_value
from axlewatch.schemas import DAILY, DAILY_MEANS, MEANS, MEASURES, fields_of, record

DAY_KEY = ("vehicle_id", "reading_date")
SUM_COLUMNS = tuple(f"{measure}_sum" for measure in MEASURES)
COUNT_COLUMNS = tuple(f"{measure}_count" for measure in MEASURES)
TOTAL_COLUMNS = (*SUM_COLUMNS, *COUNT_COLUMNS, "readings_count")
DAILY_TOTALS = record(
    **fields_of(DAILY, *DAY_KEY, "readings_count"),
    **dict.fromkeys(SUM_COLUMNS, "double"),
    **dict.fromkeys(COUNT_COLUMNS, "long"),
)


def with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reading_date", parse_local_date())


def daily_means(readings: DataFrame) -> DataFrame:
    """Build the daily warehouse table, including groups for null vehicle IDs and invalid dates."""
    means = [avg(measure).alias(name) for measure, name in zip(MEASURES, DAILY_MEANS)]
    grouped = with_reading_date(readings).groupBy(*DAY_KEY)
    return grouped.agg(*means, F.count("*").alias("readings_count"))


def daily_totals(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute daily sums and counts per vehicle. Unlike means, these can be re-aggregated."""
    sums = [
        coalesce(F.sum(col(measure).cast("double")), lit(0.0)).alias(name)
        for measure, name in zip(MEASURES, SUM_COLUMNS)
    ]
    counts = [
        F.count(measure).alias(name) for measure, name in zip(MEASURES, COUNT_COLUMNS)
    ]
    grouped = with_reading_date(readings).groupBy(*DAY_KEY, *extra_keys)
    return grouped.agg(*sums, *counts, F.count("*").alias("readings_count"))


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Sum partial daily totals into one row per vehicle and day."""
    return totals.groupBy(*DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def means_from_totals(names: tuple[str, ...] = DAILY_MEANS) -> dict[str, Column]:
    return {
        name: try_divide(total, count)
        for name, total, count in zip(names, SUM_COLUMNS, COUNT_COLUMNS)
    }


def period_rollup(readings: DataFrame) -> DataFrame:
    """Average finite values by vehicle and month, and fleet-wide by day, month and overall.

    All four grains are derived from daily totals, so the readings are aggregated only once.
    """
    finite_df = readings.withColumns(
        {measure: finite_value(measure) for measure in MEASURES}
    )
    daily_df = (
        daily_totals(finite_df)
        .where(col("reading_date").isNotNull())
        .withColumn("month", trunc("reading_date", "month"))
    )
    grain = (
        when(grouping("vehicle_id") == 0, "vehicle_month")
        .when(grouping("reading_date") == 0, "fleet_day")
        .when(grouping("month") == 0, "fleet_month")
        .otherwise("fleet_all")
    )
    grouping_sets = [["vehicle_id", "month"], ["reading_date"], ["month"], []]
    return (
        daily_df.groupingSets(grouping_sets, "vehicle_id", "reading_date", "month")
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
        .withColumns(means_from_totals(MEANS))
        .select(
            "grain",
            "vehicle_id",
            coalesce("reading_date", "month").alias("period_start"),
            col("readings_count").alias("readings"),
            *MEANS,
        )
    )
