"""Exact order statistics without collecting a group's values in a single task.

Spark's `percentile` buffers every distinct value of a group in one task's memory. For a few long
series, `exact_quantiles` iteratively refines histograms instead and never shuffles the raw values.
For any number of groups, `rank_values` range-partitions and sorts the values, and `value_at_rank`
and `interpolated_quantile` aggregate the result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    floor,
    lit,
    log,
    posexplode,
    signum,
    when,
)

from axlewatch.operators.running import with_running_aggregates

# The range is unknown on the first pass, so bins are logarithmic; doubles span under 400,000 bins.
_BINS_PER_LOG_UNIT = 128
_BINS_PER_CELL = 4096


class OrderStatistics(NamedTuple):
    """The length of a series and its values at the requested ranks or quantiles."""

    count: int
    values: list[float]


class _RankRange(NamedTuple):
    """A range of a sorted series: ranks `first` to `last` hold values from `low` to `high`."""

    series: int
    first: int
    last: int
    low: float
    high: float


def upper_quantile_level(tail_fraction: float) -> Fraction:
    """Return the quantile level `1 - tail_fraction` without floating-point rounding error."""
    return 1 - Fraction(str(tail_fraction))


def stack_as_series(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Unpivot columns into (`series`, `value`, `copies`), numbering the series from 0."""
    stacked = posexplode(array(*columns).cast("array<double>")).alias("series", "value")
    return df.select(stacked, lit(1).alias("copies"))


def values_at_ranks(
    df: DataFrame, get_ranks: Callable[[int, int], Iterable[int]]
) -> dict[int, OrderStatistics]:
    """Return the values at the requested zero-based ranks of each non-empty series.

    `df` has an integer `series`, a finite `value` and its frequency in `copies`. It is scanned two
    to five times, so it should be cheap to read. `get_ranks` takes a series id and its length. Each
    scan splits only the histogram bins that contain a target rank, so the amount of data collected
    to the driver depends on the number of ranks, not the number of rows.
    """
    magnitude = floor(log(F.abs("value")) * _BINS_PER_LOG_UNIT)
    bins = _collect_histograms(df, col("series"), signum("value"), magnitude)
    counts = {series: sum(row.copies for row in rows) for series, rows in bins.items()}
    targets = {
        series: list(get_ranks(series, count)) for series, count in counts.items()
    }
    cells = [
        cell
        for series, rows in bins.items()
        for cell in _bins_to_rank_ranges(series, 0, rows)
    ]

    found = {}
    while cells:
        unresolved = set()
        for cell in cells:
            for rank in targets[cell.series]:
                if cell.first < rank < cell.last and cell.low < cell.high:
                    unresolved.add(cell)
                elif cell.first <= rank <= cell.last:
                    found[cell.series, rank] = (
                        cell.high if rank == cell.last else cell.low
                    )
        cells = _split(df, sorted(unresolved)) if unresolved else []
    return {
        series: OrderStatistics(
            counts[series], [found[series, rank] for rank in targets[series]]
        )
        for series in targets
    }


def exact_quantiles(
    df: DataFrame, levels: Mapping[int, Sequence[Fraction]]
) -> dict[int, OrderStatistics]:
    """Compute linearly interpolated quantiles of each non-empty series; see `values_at_ranks`."""

    def get_bounding_ranks(series: int, count: int) -> list[int]:
        positions = [level * (count - 1) for level in levels[series]]
        return [
            round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)
        ]

    quantiles = {}
    for series, (count, values) in values_at_ranks(df, get_bounding_ranks).items():
        bounds = zip(levels[series], values[::2], values[1::2])
        interpolated = [
            low + float(q * (count - 1) % 1) * (high - low) for q, low, high in bounds
        ]
        quantiles[series] = OrderStatistics(count, interpolated)
    return quantiles


def _collect_histograms(
    df: DataFrame, key: Column, *bin_keys: Column
) -> dict[int, list[Row]]:
    bins = df.groupBy(key.alias("owner"), *bin_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("copies").alias("copies"),
    )
    histograms = defaultdict(list)
    for row in bins.select("owner", "low", "high", "copies").collect():
        histograms[row.owner].append(row)
    return histograms


def _bins_to_rank_ranges(
    series: int, first_rank: int, bins: list[Row]
) -> Iterator[_RankRange]:
    for row in sorted(bins, key=lambda row: row.low):
        yield _RankRange(
            series, first_rank, first_rank + row.copies - 1, row.low, row.high
        )
        first_rank += row.copies


def _split(df: DataFrame, cells: list[_RankRange]) -> list[_RankRange]:
    branches = " ".join(
        f"WHEN series = {cell.series} AND value >= {cell.low!r}D AND value <= {cell.high!r}D THEN"
        f" struct({index} AS cell, (value - {cell.low!r}D) / {cell.high - cell.low!r}D AS part)"
        for index, cell in enumerate(cells)
    )
    tagged = df.withColumn("place", expr(f"CASE {branches} END")).where(
        "place IS NOT NULL"
    )
    bins = _collect_histograms(
        tagged, col("place.cell"), floor(col("place.part") * _BINS_PER_CELL)
    )
    return [
        subrange
        for index, cell in enumerate(cells)
        for subrange in _bins_to_rank_ranges(cell.series, cell.first, bins[index])
    ]


def rank_values(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank value counts (`copies` per group and distinct value) for the aggregates below."""
    return with_running_aggregates(value_counts, keys, [value_col], sums=["copies"])


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate `rank_values` output to the value at the zero-based `rank`."""
    return F.max(when(col("copies_before") <= rank, col(value_col)))


def nearest_rank(level: Fraction) -> Column:
    """Return the rank of the lowest value with at least `level` of its group at or below it."""
    return _div_by_denominator(col("copies_total") * level.numerator - 1, level)


def lower_rank(level: Fraction) -> Column:
    """Return the rank of the lower of the two values that bound the quantile."""
    return _div_by_denominator((col("copies_total") - 1) * level.numerator, level)


def interpolated_quantile(value_col: str, level: Fraction) -> Column:
    """Aggregate `rank_values` output to a linearly interpolated quantile."""
    low = value_at_rank(value_col, lower_rank(level)).cast("double")
    high = value_at_rank(value_col, lower_rank(level) + 1).cast("double")
    remainder = (F.max("copies_total") - 1) * level.numerator % level.denominator
    return low + remainder / level.denominator * (high - low)


def _div_by_denominator(numerator: Column, level: Fraction) -> Column:
    return call_function("div", numerator, lit(level.denominator))
