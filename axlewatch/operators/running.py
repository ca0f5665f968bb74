"""Running aggregates over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from axlewatch.runtime import materialize

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group.

    Adds `<name>_before` and the group's `<name>_total` for each column in `sums`, and
    `<name>_before` (null for the first row) for each column in `maxima`. `order_by` must be unique
    within a group, so aggregate ties first.

    A window over `keys` would sort a whole group in one task. Instead, rows are range-partitioned
    evenly, regardless of group boundaries. Aggregates are computed per partition and then combined
    with those of the group's other partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_slice": spark_partition_id(),
                "_group": struct(*keys) if keys else lit(0),
            }
        )
    )
    local_window = Window.partitionBy("_slice", "_group")
    preceding = local_window.orderBy(*order_by).rowsBetween(*_PRECEDING_ROWS_FRAME)
    zero = lit(0)

    running = {}
    for name in sums:
        local_sum = coalesce(F.sum(name).over(preceding), zero)
        running[f"{name}_before"] = local_sum + coalesce(f"_{name}_carried", zero)
        running[f"{name}_total"] = coalesce(
            f"_{name}_total", F.sum(name).over(local_window)
        )
    for name in maxima:
        running[f"{name}_before"] = greatest(
            F.max(name).over(preceding), f"_{name}_carried"
        )

    cross_partition_aggs = broadcast(
        _cross_partition_aggregates(partitioned, sums, maxima)
    )
    return (
        # One task per range partition; the window's hash shuffle would give some tasks several.
        partitioned.repartitionById(
            max(1, partitioned.rdd.getNumPartitions()), "_slice"
        )
        .join(cross_partition_aggs, ["_slice", "_group"], "left")
        .withColumns(running)
        .select(*df.columns, *running)
    )


def _cross_partition_aggregates(
    df: DataFrame, sums: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """Compute preceding-partition aggregates and totals for groups that span several partitions.

    Only a partition's first and last group can cross its boundaries, so there are at most two rows
    per shuffle partition.
    """
    group_window = Window.partitionBy("_group")
    preceding = group_window.orderBy("_slice").rowsBetween(*_PRECEDING_ROWS_FRAME)
    return (
        df.groupBy("_slice", "_group")
        .agg(*[F.sum(n).alias(n) for n in sums], *[F.max(n).alias(n) for n in maxima])
        .select(
            "_slice",
            "_group",
            count("*").over(group_window).alias("_slices"),
            *[F.sum(name).over(preceding).alias(f"_{name}_carried") for name in sums],
            *[F.sum(name).over(group_window).alias(f"_{name}_total") for name in sums],
            *[F.max(name).over(preceding).alias(f"_{name}_carried") for name in maxima],
        )
        .where(col("_slices") > 1)
    )


def with_serial_id(df: DataFrame, order_by: Sequence[str], first_id: int) -> DataFrame:
    """Add a consecutive `id` column, ordered by `order_by` and starting at `first_id`."""
    counted = with_running_aggregates(
        df.withColumn("_row", lit(1)), [], order_by, sums=["_row"]
    )
    return counted.select((col("_row_before") + first_id).alias("id"), *df.columns)
