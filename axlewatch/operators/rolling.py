"""Trailing-window aggregates per vehicle and event time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from axlewatch.functions.clock import MICROS_PER_SECOND, period_index
from axlewatch.functions.measures import has_finite_inputs
from axlewatch.operators.windows import WINDOW_SECONDS
from axlewatch.schemas import MEANS, MEASURES

# Larger buckets would shuffle fewer rows twice, but increase skew for high-volume vehicles.
_BLOCKS_PER_BUCKET = 12

_AGGREGATES = {"readings": F.sum, **dict.fromkeys(MEASURES, F.sum), "max_vib": F.max}


def rolling_features(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute count, means and peak vibration of a vehicle's finite readings in (t - seconds, t].

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time
    is split into window-length blocks, so that every window is a prefix of one block plus a suffix
    of the previous one. A forward running aggregate gives the prefix. Each row is then copied into
    the next block at its expiry time, where a backward running aggregate gives the suffix. A task
    needs only two blocks of a vehicle at a time, and nothing is subtracted, so outliers leave no
    floating-point error in later windows.

    Blocks are shuffled in small buckets and rows are copied within each task, so only the last
    block of a bucket is shuffled twice.
    """
    per_timestamp = (
        readings.where(col("vehicle_id").isNotNull() & has_finite_inputs())
        .groupBy("vehicle_id", "event_time")
        .agg(
            count("*").alias("readings"),
            *[F.sum(measure).alias(measure) for measure in MEASURES],
            F.max("vibration").alias("max_vib"),
        )
    )
    expiry = timestamp_micros(unix_micros("event_time") + seconds * MICROS_PER_SECOND)

    def to_bucket(time: Column | str) -> Column:
        return period_index(time, seconds * _BLOCKS_PER_BUCKET)

    buckets = explode(sequence(to_bucket("event_time"), to_bucket(expiry))).alias(
        "_stretch"
    )
    # The row count doubles after this shuffle, so AQE must not coalesce its partitions by size.
    num_partitions = _initial_shuffle_partitions(readings.sparkSession)
    bucketed = per_timestamp.select("*", buckets).repartition(
        num_partitions, "_stretch", "vehicle_id"
    )

    is_copy = col("_lent")
    # `_block` comes first because numbers sort faster than ids with a common prefix.
    block_window = Window.partitionBy("_block", "_stretch", "vehicle_id")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    forward = block_window.orderBy("event_time").rowsBetween(*running_frame)
    # A row that expires exactly at t is outside the window, so its copy sorts after the row at t.
    backward = block_window.orderBy(desc("_at"), is_copy).rowsBetween(*running_frame)
    prefix_aggs = {
        f"_head_{name}": agg(name).over(forward) for name, agg in _AGGREGATES.items()
    }
    exploded = (
        bucketed.withColumn("_block", period_index("event_time", seconds))
        .withColumns(prefix_aggs)
        .withColumn("_lent", explode(lit([False, True])))
        .withColumn("_at", when(is_copy, expiry).otherwise(col("event_time")))
        .withColumn("_block", period_index("_at", seconds))
        .where(to_bucket("_at") == col("_stretch"))
    )

    def get_partial_aggs(name: str) -> tuple[Column, Column]:
        return col(f"_head_{name}"), _AGGREGATES[name](when(is_copy, col(name))).over(
            backward
        )

    def sum_partial_aggs(name: str) -> Column:
        prefix, suffix = get_partial_aggs(name)
        return (prefix + coalesce(suffix, lit(0))).alias(name)

    windowed = exploded.select(
        "vehicle_id",
        col("_at").alias("event_time"),
        is_copy,
        *[sum_partial_aggs(name) for name in ("readings", *MEASURES)],
        greatest(*get_partial_aggs("max_vib")).alias("max_vib"),
    )
    means = [
        try_divide(name, "readings").alias(mean) for name, mean in zip(MEASURES, MEANS)
    ]
    return windowed.where(~is_copy).select(
        "vehicle_id", "event_time", "readings", *means, "max_vib"
    )


def _initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
