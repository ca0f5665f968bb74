"""Jobs that load the warehouse and repair the document store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from axlewatch.functions.clock import MICROS_PER_SECOND, utc_midnight, utc_date
from axlewatch.operators.daily import (
    daily_totals,
    means_from_totals,
    merge_daily_totals,
)
from axlewatch.operators.relational import null_safe_anti_join
from axlewatch.operators.running import with_serial_id
from axlewatch.operators.validation import parse_snapshot_lines
from axlewatch.operators.windows import (
    LATENESS_SECONDS,
    ScoringRule,
    vibration_rule,
    window_means,
    with_window_bounds,
)
from axlewatch.runtime import dataframe_from_rows, materialize
from axlewatch.schemas import ALERT, DAILY, FEATURES, MEANS, SCORED_WINDOW
from axlewatch.sources.documents import DocumentStore
from axlewatch.sources.lake import RawLake, SegmentTotals
from axlewatch.sources.tables import Table

WINDOW_KEY = ("vehicle_id", "window_start")


def load_daily_table(
    lake: RawLake, daily_table: Table, segment_totals: SegmentTotals | None = None
) -> None:
    """Overwrite the daily table with daily means of all archived readings, including expired ones.

    Segments already aggregated in `segment_totals` are not read again.
    """
    readings_df, precomputed_df = lake.read_with_expired(segment_totals)
    totals_df = daily_totals(readings_df)
    if precomputed_df is not None:
        totals_df = merge_daily_totals(totals_df.unionByName(precomputed_df))
    daily_table.replace(totals_df.withColumns(means_from_totals()).select(DAILY.names))


def append_features(feature_table: Table, df: DataFrame, order_by: list[str]) -> None:
    """Append labelled rows, assigning the next sequential IDs in `order_by` order.

    Creates the table if it does not exist.
    """
    feature_table.create_if_absent(dataframe_from_rows(df.sparkSession, FEATURES))
    max_id = feature_table.read().agg(F.max("id")).first()[0]
    numbered_df = with_serial_id(
        df, order_by, first_id=1 if max_id is None else max_id + 1
    )
    feature_table.append(numbered_df.select(FEATURES.names))


def append_delivered_features(
    feature_table: Table, lines_df: DataFrame, allow_any_number: bool = False
) -> None:
    """Parse CSV snapshot lines and append the valid rows in file and line order."""
    valid_df = parse_snapshot_lines(lines_df, allow_any_number).where("valid")
    append_features(feature_table, valid_df, ["file_id", "line_no"])


def load_alerts(windows_df: DataFrame, alert_table: Table, load_no: int) -> None:
    """Append new alerts from scored windows. Loads with overlapping data create no duplicates.

    The alert table is read only for the dates of the incoming alerts.
    """
    alert_table.create_if_absent(dataframe_from_rows(windows_df.sparkSession, ALERT))
    incoming_df = materialize(
        windows_df.where("anomaly_score = 1").dropDuplicates(list(WINDOW_KEY))
    )
    new_alerts_df = null_safe_anti_join(
        incoming_df,
        alert_table.read_dates("window_start", _collect_window_dates(incoming_df)),
        WINDOW_KEY,
    )
    alert_table.append(
        new_alerts_df.withColumn("load_no", lit(load_no)).select(ALERT.names)
    )


def repair_windows(
    readings_df: DataFrame,
    document_store: DocumentStore,
    rule: ScoringRule = vibration_rule,
    since: date | None = None,
) -> DataFrame:
    """Recompute closed windows from timestamped readings and upsert missing or incomplete ones.

    Returns the repaired windows, with their previous values in `live_readings` and `live_score`.
    Open windows are left to the streaming job, and windows before the UTC date `since` are skipped.
    The document store is read only for the dates of the recomputed windows.
    """
    means_df = with_window_bounds(
        window_means(readings_df, F.max(unix_micros("event_time")).alias("newest"))
    )
    recomputed_df = materialize(
        means_df.where(col("window_start") >= utc_midnight(since))
        if since
        else means_df
    )
    max_event_micros = lit(recomputed_df.agg(F.max("newest")).first()[0]).cast("long")
    is_closed = (
        unix_micros("window_end")
        <= max_event_micros - LATENESS_SECONDS * MICROS_PER_SECOND
    )

    join_key = struct(*WINDOW_KEY).alias("key")
    existing_df = document_store.read_dates(
        _collect_window_dates(recomputed_df)
    ).select(
        join_key,
        col("readings").alias("live_readings"),
        col("anomaly_score").alias("live_score"),
    )
    repaired_df = materialize(
        recomputed_df.where(is_closed)
        .select("*", join_key)
        .join(existing_df, "key", "left")
        .fillna({"live_readings": 0})
        .where(col("live_readings") < col("readings"))
        .withColumn("anomaly_score", rule(*MEANS))
        .select(*SCORED_WINDOW.names, "live_readings", "live_score")
    )
    document_store.upsert(repaired_df)
    return repaired_df


def _collect_window_dates(windows_df: DataFrame) -> list[date]:
    return [
        row[0]
        for row in windows_df.select(utc_date("window_start")).distinct().collect()
    ]
