"""Validation of sensor measures and coordinates, and the vibration alert rule."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, isnan, lit, map_keys, when

from axlewatch.schemas import MEASURES

# Expected value ranges for a healthy sensor (inclusive).
NOMINAL_RANGES = {
    "temperature": (70.0, 120.0),
    "vibration": (0.1, 5.0),
    "rpm": (500, 6000),
}

# Vibration strictly above this threshold is an anomaly.
VIBRATION_LIMIT = 3.0

# Treat means within this tolerance as equal, so distributed summation order cannot change a result.
TOLERANCE = 1e-9


def is_finite(name: str) -> Column:
    """Return true unless the column is null, NaN or infinite."""
    return coalesce(F.abs(col(name).cast("double")) < math.inf, lit(False))


def finite_value(name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def has_finite_inputs(input_cols: Sequence[str] = MEASURES) -> Column:
    """Check whether all model input columns are finite."""
    return reduce(operator.and_, map(is_finite, input_cols))


def in_nominal_range(measure: str) -> Column:
    return col(measure).between(*NOMINAL_RANGES[measure])


def is_above(name: str, threshold: float) -> Column:
    """Check whether the column is strictly greater than `threshold`.

    Returns false for null and for NaN, which Spark otherwise orders above all numbers.
    """
    return coalesce((col(name) > threshold) & ~isnan(name), lit(False))


def is_alert(mean_col: str = "avg_vib", threshold: float = VIBRATION_LIMIT) -> Column:
    """Check whether a window's mean vibration exceeds `threshold`. Equality is not an alert."""
    return is_above(mean_col, threshold + TOLERANCE)


def rule_score(mean_col: str = "avg_vib", threshold: float = VIBRATION_LIMIT) -> Column:
    """Return the vibration rule score: 1.0 for an alert, otherwise 0.0."""
    return is_alert(mean_col, threshold).cast("double")


def snap_to_zero(value: Column) -> Column:
    """Round values within `TOLERANCE` of zero to zero to remove floating-point noise."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def coordinates() -> tuple[Column, Column]:
    """Extract `lat` and `lon` from the location map, returning null for missing keys."""
    location = col("location")
    return location["lat"].alias("lat"), location["lon"].alias("lon")


def location_size() -> Column:
    """Return the number of entries in the location map, or null if the map is null."""
    return array_size(map_keys("location")).alias("location_size")


def has_valid_position() -> Column:
    """Check that coordinates are in range and not (0, 0), which indicates no GPS fix."""
    lat, lon = coordinates()
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return coalesce(in_range & ((lat != 0) | (lon != 0)), lit(False))
