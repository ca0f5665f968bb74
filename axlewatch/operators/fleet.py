"""Fleet and data quality reports over archived readings."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from axlewatch.functions.clock import event_time, parse_local_date, week_start
from axlewatch.functions.measures import (
    VIBRATION_LIMIT,
    coordinates,
    finite_value,
    has_valid_position,
    in_nominal_range,
    is_alert,
    is_finite,
    has_finite_inputs,
)
from axlewatch.operators.relational import with_computed_columns
from axlewatch.schemas import MEASURES

ENVELOPE_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 registers: a standard error of 0.8% from a sketch of at most 16 KB.
_HLL_LG_CONFIG_K = 14


def quality_report(readings: DataFrame) -> DataFrame:
    """Count data quality issues per vehicle.

    Covers duplicates, invalid timestamps, missing or non-finite measures, out-of-range values and
    invalid positions.
    """
    deduplicated_df = readings.groupBy("vehicle_id", "timestamp", *MEASURES).agg(
        count("*").alias("copies"), count_if(~has_valid_position()).alias("no_position")
    )
    out_of_range = [
        is_finite(measure) & ~in_nominal_range(measure) for measure in MEASURES
    ]
    checks = {
        "no_event_time": event_time().isNull(),
        "unusable": ~has_finite_inputs(),
        "out_of_range": reduce(operator.or_, out_of_range),
    }
    copies = col("copies")
    return deduplicated_df.groupBy("vehicle_id").agg(
        F.sum(copies).alias("readings"),
        F.sum(copies - 1).alias("repeats"),
        *[
            F.sum(when(failed, copies).otherwise(0)).alias(name)
            for name, failed in checks.items()
        ],
        F.sum("no_position").alias("no_position"),
    )


def operating_envelopes(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 per vehicle and measure, with rank error at most 1/accuracy."""
    quantiles = list(ENVELOPE_QUANTILES.values())
    summaries = []
    for measure in MEASURES:
        value = finite_value(measure).cast("double")
        summaries.append(
            struct(
                lit(measure).alias("measure"),
                count(value).alias("value_count"),
                percentile_approx(value, quantiles, accuracy).alias("estimates"),
            )
        )
    estimates = [
        col("estimates")[i].alias(name) for i, name in enumerate(ENVELOPE_QUANTILES)
    ]
    return (
        readings.where(col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(array(*summaries).alias("summaries"))
        .select("vehicle_id", inline("summaries"))
        .where(col("value_count") > 0)
        .select("vehicle_id", "measure", "value_count", *estimates)
    )


def active_vehicles(readings: DataFrame) -> DataFrame:
    """Estimate distinct vehicle counts per day and over the trailing seven days.

    Only one HyperLogLog sketch per day and task is shuffled; weekly counts union the daily sketches.
    """
    valid_df = readings.where(col("vehicle_id").isNotNull())
    daily_sketches = (
        with_computed_columns(valid_df, day=parse_local_date())
        .where(col("day").isNotNull())
        .groupBy("day")
        .agg(
            count("*").alias("readings"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("vehicle_id"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
        # A self-union makes the estimate depend only on the registers, not on insertion order.
        .withColumn("sketch", hll_union("sketch", "sketch"))
    )
    is_same_day = col("day") == col("reading_date")

    def estimate_distinct_count(sketch):
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        daily_sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .withColumn("reading_date", date_add("day", "days_later"))
        .groupBy("reading_date")
        .agg(
            F.max(when(is_same_day, col("readings"))).alias("readings"),
            estimate_distinct_count(when(is_same_day, col("sketch"))).alias(
                "vehicles_day"
            ),
            estimate_distinct_count("sketch").alias("vehicles_7d"),
        )
        .where(col("readings").isNotNull())
    )


def weekly_top_alerting_vehicles(windows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each week's `top_n` vehicles by alert window count, breaking ties by lowest ID."""
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("alert_windows"), "vehicle_id"
    )
    return (
        windows.where(col("vehicle_id").isNotNull())
        .groupBy(week_start("window_start").alias("week_start"), "vehicle_id")
        .agg(
            count_if(is_alert()).alias("alert_windows"), count("*").alias("all_windows")
        )
        .where(col("alert_windows") > 0)
        # Spark applies the rank limit in every task before the shuffle by week.
        .withColumn("vehicle_rank", row_number().over(rank_window))
        .where(col("vehicle_rank") <= top_n)
        .select(
            "week_start", "vehicle_rank", "vehicle_id", "alert_windows", "all_windows"
        )
        .withColumn("alert_share", col("alert_windows") / col("all_windows"))
    )


def hotspots(readings: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Aggregate vibration by geographic grid cell.

    High vibration across many vehicles in one cell suggests a road defect, not a vehicle fault.
    """
    lat, lon = coordinates()
    cell_vehicle_totals = (
        readings.where(has_valid_position() & is_finite("vibration"))
        .groupBy(
            floor(lat * cells_per_degree).cast("int").alias("cell_lat"),
            floor(lon * cells_per_degree).cast("int").alias("cell_lon"),
            "vehicle_id",
        )
        .agg(
            count("*").alias("readings"),
            F.sum("vibration").alias("vibration_sum"),
            count_if(col("vibration") > VIBRATION_LIMIT).alias("high_readings"),
        )
    )
    return cell_vehicle_totals.groupBy("cell_lat", "cell_lon").agg(
        F.sum("readings").alias("readings"),
        (F.sum("vibration_sum") / F.sum("readings")).alias("avg_vib"),
        F.sum("high_readings").alias("high_readings"),
        count("vehicle_id").alias("vehicles"),
        count(when(col("high_readings") > 0, col("vehicle_id"))).alias("high_vehicles"),
    )
