"""K-means clustering of nominal readings into operating modes.

Spark ML's KMeans initializes centroids randomly. Fixed initial centroids along the diagonal make
the modes deterministic and order them from idle to full load, so each iteration is implemented
here as a plain aggregation.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    when,
)

from axlewatch.functions.measures import (
    NOMINAL_RANGES,
    VIBRATION_LIMIT,
    in_nominal_range,
)
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import MEASURES, record

_MODE = record(
    mode_no="integer",
    **dict.fromkeys(MEASURES, "double"),
    readings="long",
    high_readings="long",
)
_DISTANCE_TOLERANCE = 1e-12


def cluster_modes(
    readings: DataFrame, num_modes: int = 4, num_iterations: int = 10
) -> DataFrame:
    """Return each mode's centroid, reading count and count of readings above the vibration limit.

    Every iteration scans three columns and shuffles one row per mode and task.
    """
    lows, highs = np.array([NOMINAL_RANGES[measure] for measure in MEASURES], float).T
    points = readings
    for measure in MEASURES:
        points = points.where(in_nominal_range(measure))
    scaled_cols = [
        ((col(measure) - low) / (high - low)).alias(measure)
        for measure, low, high in zip(MEASURES, lows.tolist(), highs.tolist())
    ]
    points = points.select(
        *scaled_cols, (col("vibration") > VIBRATION_LIMIT).alias("high")
    )
    agg_exprs = [
        array(*map(avg, MEASURES)).alias("centre"),
        count("*").alias("readings"),
        count_if("high").alias("high_readings"),
    ]
    distances, nearest_mode = _cluster_assignment_columns(num_modes)

    centroids = np.tile(
        (2 * np.arange(num_modes)[:, None] + 1) / (2 * num_modes), len(MEASURES)
    )
    mode_stats = {}
    for _ in range(num_iterations):
        # Pass the centroids as one array literal to reuse the first iteration's generated code.
        literal = expr(
            f"array({', '.join(f'{value!r}D' for value in centroids.ravel().tolist())})"
        )
        grouped = (
            points.withColumn("centres", literal)
            .withColumns(distances)
            .groupBy(nearest_mode)
        )
        mode_stats = {row.mode_no: row for row in grouped.agg(*agg_exprs).collect()}
        for mode_no, row in mode_stats.items():
            centroids[mode_no] = row.centre

    rows = [
        {
            "mode_no": mode_no,
            **dict(zip(MEASURES, lows + centroid * (highs - lows))),
            "readings": mode_stats[mode_no].readings if mode_no in mode_stats else 0,
            "high_readings": (
                mode_stats[mode_no].high_readings if mode_no in mode_stats else 0
            ),
        }
        for mode_no, centroid in enumerate(centroids)
    ]
    return dataframe_from_rows(readings.sparkSession, _MODE, rows)


def _cluster_assignment_columns(num_modes: int) -> tuple[dict[str, Column], Column]:
    """Build columns for the squared distances to the flattened `centres` and the nearest mode.

    Ties resolve to the lowest mode number.
    """
    distances = {}
    for mode_no in range(num_modes):
        offset = mode_no * len(MEASURES)
        deltas = [
            f"({name} - centres[{offset + axis}])" for axis, name in enumerate(MEASURES)
        ]
        distances[f"distance_{mode_no}"] = expr(
            " + ".join(f"{d} * {d}" for d in deltas)
        )
    min_distance = least(*distances, lit(math.inf))
    candidates = [
        when(col(name) - min_distance <= _DISTANCE_TOLERANCE, i)
        for i, name in enumerate(distances)
    ]
    return distances, coalesce(*candidates).alias("mode_no")
