"""Warehouse loads and feature snapshots, with results read back from storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlewatch.jobs.training import export_snapshot
from axlewatch.jobs.warehouse import (
    append_delivered_features,
    load_alerts,
    load_daily_table,
)
from axlewatch.operators.codec import decode_measures, filter_valid_event_time
from axlewatch.operators.validation import parse_snapshot_lines
from axlewatch.operators.windows import scored_windows
from axlewatch.plans.workspace import Workspace, utc
from axlewatch.runtime import materialize
from axlewatch.schemas import ALERT, DAILY, FEATURES
from axlewatch.sources.keyed import change_type
from axlewatch.sources.locations import open_table
from axlewatch.sources.tables import SourceBatchId, FeatureSnapshot
from axlewatch.sources.warehouse import DailyTotalsTable

# Default overlap interval: alerts that start within it are included in both loads.
LOAD_OVERLAP = (utc("2025-02-28 23:50"), utc("2025-03-01 00:10"))


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly full load: overwrite the daily table with lake means per vehicle and day.

    Means ignore nulls and propagate NaN. `readings_count` counts every row, and null vehicles and
    dates are retained, so the counts sum to the lake's row count.
    """
    workspace = Workspace(spark, data_dir)
    daily_table = workspace.new_table("daily", DAILY)
    load_daily_table(workspace.lake, daily_table)
    return daily_table.read()


def daily_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's readings into the lake's daily table and report each row's change type.

    The result equals a full rebuild, but only the totals of the new readings are written.
    `change_kind` is `inserted`, `updated` or `unchanged`.
    """
    workspace = Workspace(spark, data_dir)
    daily_table = DailyTotalsTable(spark, workspace.path("daily"))
    daily_table.add_readings(workspace.lake.read(), SourceBatchId("lake"))
    daily_table.add_readings(
        decode_measures(workspace.sensor_topic.read()), SourceBatchId("topic")
    )
    return daily_table.means().select(
        *DAILY.names, change_type("topic").alias("change_kind")
    )


def alerts_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    overlap: tuple[datetime, datetime] = LOAD_OVERLAP,
) -> DataFrame:
    """Run two overlapping alert loads and return each alert with the load that inserted it.

    Loads overlap so that no alert is missed at the boundary. Alerts are deduplicated by vehicle
    and window start, and existing rows are never updated.
    """
    workspace = Workspace(spark, data_dir)
    table = open_table(spark, workspace.path("alerts"), ALERT)
    windows = scored_windows(
        filter_valid_event_time(decode_measures(workspace.sensor_topic.read()))
    )
    alerts = materialize(windows.where(col("anomaly_score") == 1))
    load_alerts(alerts.where(col("window_start") < overlap[1]), table, load_no=1)
    load_alerts(alerts.where(col("window_start") >= overlap[0]), table, load_no=2)
    return table.read()


def features_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming CSV rows to the feature table with sequential ids and return the table.

    New ids continue from the highest existing id without gaps, in file and line order. Lines that
    are not valid data are skipped.
    """
    workspace = Workspace(spark, data_dir)
    feature_table = workspace.new_table("features", FEATURES)
    feature_table.create_if_absent(workspace.features.read())
    append_delivered_features(feature_table, workspace.csv_lines.read())
    return feature_table.read()


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to a CSV snapshot and read it back, with all values preserved.

    A snapshot is a point-in-time copy of the training data. It contains the measures and label of
    every row, including invalid rows, but no ids.
    """
    workspace = Workspace(spark, data_dir)
    snapshot = FeatureSnapshot(spark, workspace.path("snapshot"))
    export_snapshot(workspace.features, snapshot)
    return snapshot.read()


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming CSV lines into typed training rows, flagging invalid lines.

    Headers and blank lines are skipped. Each row retains its file and line number, so that invalid
    records can be traced to their source.
    """
    return parse_snapshot_lines(Workspace(spark, data_dir).csv_lines.read())
