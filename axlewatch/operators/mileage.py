"""Daily distance and running time per vehicle, derived from reported positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from axlewatch.functions.clock import HOUR, MICROS_PER_SECOND, period_index, utc_date
from axlewatch.functions.measures import coordinates, has_valid_position

EARTH_RADIUS_KM = 6371
MAX_LEG_SECONDS = 60
MAX_SPEED_KMH = 200

_LEGS_PER_BLOCK = 30


def daily_mileage(
    readings: DataFrame,
    max_leg_seconds: int = MAX_LEG_SECONDS,
    max_speed: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Aggregate GPS fixes, position jumps, distance and running time per vehicle and UTC date.

    Readings must have an `event_time`; those with a null vehicle ID or invalid position are dropped.
    Fixes are deduplicated per vehicle and event time, keeping the minimum (latitude, longitude).
    A leg connects consecutive fixes at most `max_leg_seconds` apart and is assigned to the later
    fix's date. Legs faster than `max_speed` km/h count as jumps and add no distance or running time.

    The window is partitioned by short time buckets to spread a skewed vehicle ID across tasks.
    Fixes near the end of a bucket are replicated into the next so that legs can cross the boundary.
    """
    bucket_seconds = _LEGS_PER_BLOCK * max_leg_seconds
    event_micros = unix_micros("event_time")
    event_bucket = period_index("event_time", bucket_seconds)
    max_leg_end = timestamp_micros(event_micros + max_leg_seconds * MICROS_PER_SECOND)
    bucket_window = Window.partitionBy("block", "vehicle_id").orderBy("event_time")
    elapsed_seconds = (
        event_micros - lag(event_micros).over(bucket_window)
    ) / MICROS_PER_SECOND
    legs = (
        readings.where(isnotnull("vehicle_id") & has_valid_position())
        .groupBy("event_time", "vehicle_id")
        .agg(F.min(struct(*coordinates())).alias("place"))
        .withColumn(
            "block",
            explode(sequence(event_bucket, period_index(max_leg_end, bucket_seconds))),
        )
        .withColumns(
            {"seconds": elapsed_seconds, "origin": lag("place").over(bucket_window)}
        )
        .where(col("block") == event_bucket)
        .withColumn("km", great_circle_km(col("origin"), col("place")))
    )
    is_leg = col("seconds") <= max_leg_seconds
    exceeds_max_speed = col("km") * HOUR > max_speed * col("seconds")

    def sum_valid_legs(name: str) -> Column:
        return F.sum(when(is_leg & ~exceeds_max_speed, col(name)).otherwise(0.0))

    return legs.groupBy("vehicle_id", utc_date("event_time").alias("travel_date")).agg(
        count("*").alias("fixes"),
        count_if(is_leg & exceeds_max_speed).alias("jumps"),
        sum_valid_legs("km").alias("distance_km"),
        sum_valid_legs("seconds").alias("running_seconds"),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs of `lat` and `lon` in degrees."""

    def haversine(axis: str) -> Column:
        return sin(radians(end[axis] - start[axis]) / 2) ** 2

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    hav_angle = haversine("lat") + cos_lat_product * haversine("lon")
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
