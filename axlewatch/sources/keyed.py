"""Merge-on-read file tables with one row per key, where write cost scales with the change size.

Each batch is stored as a separate segment. Versions of a key are merged at read time, and
permanently during compaction. Filters on key columns are pushed down below the merge.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    collect_set,
    flatten,
    lit,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from axlewatch.schemas import fields_of, record
from axlewatch.sources.segments import Segment, SegmentedTable
from axlewatch.sources.tables import SourceBatchId

Aggregate = Callable[[str], Column]


class KeyedTable(SegmentedTable):
    """Deduplicates by key, keeping the row with the highest `precedence`, then the latest revision.

    The partition column, if any, must be one of the keys.
    """

    last_tier = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: str | None = None,
        precedence: Sequence[str] = (),
        **file_settings,
    ):
        storage_schema = record(**fields_of(schema), revision="long")
        super().__init__(spark, path, storage_schema, partition_by, **file_settings)
        self.keys = list(keys)
        self._order = [*precedence, "revision"]

    def upsert(self, df: DataFrame, batch_id: SourceBatchId | None = None) -> None:
        """Insert or replace rows by key. Keys must be unique within `df`."""
        self.write_batch(
            df.withColumn("revision", lit(self.snapshot().version)), batch_id
        )

    def rows_of(self, segments: Sequence[Segment]) -> DataFrame:
        return self._merged(segments).drop("revision")

    def _merged(self, segments: Sequence[Segment]) -> DataFrame:
        df = super().rows_of(segments)
        if len(segments) > 1:
            values = struct(
                *[name for name in self.schema.names if name not in self.keys]
            )
            latest_values = max_by(values, struct(*self._order)).alias("newest")
            df = (
                df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")
            )
        return df.select(self.schema.names)


class IncrementalAggregateTable(SegmentedTable):
    """Running aggregates that apply each batch exactly once. Each row lists its `sources`."""

    last_tier = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        aggregates: Mapping[str, Aggregate],
        partition_by: str | None = None,
    ):
        """`aggregates` maps columns to merge functions; the remaining columns form the key."""
        storage_schema = record(**fields_of(schema), sources=ArrayType(StringType()))
        super().__init__(spark, path, storage_schema, partition_by)
        self.keys = [name for name in schema.names if name not in aggregates]
        self._aggregates = {**aggregates, "sources": _collect_distinct_sources}

    def absorb(self, totals: DataFrame, batch_id: SourceBatchId) -> None:
        """Merge a batch of partial aggregates. `totals` must have one row per key."""
        self.write_batch(totals.withColumn("sources", lit([batch_id.source])), batch_id)

    def rows_of(self, segments: Sequence[Segment]) -> DataFrame:
        df = super().rows_of(segments)
        if len(segments) > 1:
            agg_exprs = [
                aggregate(name).alias(name)
                for name, aggregate in self._aggregates.items()
            ]
            df = df.groupBy(*self.keys).agg(*agg_exprs)
        return df.select(self.schema.names)


def change_type(source: str) -> Column:
    """Classify an aggregate row as `inserted`, `updated` or `unchanged` by the latest `source`."""
    return (
        when(~array_contains("sources", source), "unchanged")
        .when(size("sources") == 1, "inserted")
        .otherwise("updated")
    )


def _collect_distinct_sources(name: str) -> Column:
    return array_distinct(flatten(collect_set(name)))
