"""Backfills, reports and maintenance over the whole raw lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from axlewatch.functions.clock import MINUTE
from axlewatch.jobs.lake import compact_lake, describe_partitions, vehicle_history
from axlewatch.models.alert_forecast import forecast_alerts
from axlewatch.models.modes import cluster_modes
from axlewatch.operators import daily, fleet, mileage, rolling, spans, wear
from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.windows import (
    ScoringRule,
    peak_load_rule,
    scored_windows,
    vibration_windows,
)
from axlewatch.plans.workspace import Workspace, utc

# Defaults for the history extract: the factory-assigned unit id and a two-week period.
FACTORY_DEFAULT_ID = "unit-000000"
INCIDENT_PERIOD = (utc("2025-02-03 00:00"), utc("2025-02-17 00:00"))
# Default date range for forecast backtesting (inclusive).
FORECAST_DAYS = (date(2025, 2, 19), date(2025, 2, 28))


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).lake.read()


def lake_scored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the live job's window means and vibration flags from the archive.

    Returns one row per vehicle and 10-second window, sliding every 5 seconds. Unlike in streaming,
    no readings are dropped as late and every window is emitted.
    """
    return scored_windows(filter_valid_event_time(_read_lake(spark, data_dir)))


def custom_window_scorer(
    spark: SparkSession,
    data_dir: str,
    rule: ScoringRule = peak_load_rule,
    seconds: int = MINUTE,
    slide_seconds: int = MINUTE,
) -> DataFrame:
    """Score windows of any duration with a custom rule, defaulting to peak load per minute.

    A rule is a column expression over the three means, or Python code wrapped in `pandas_rule`. Use
    this to backtest a rule before deploying it to the live job.
    """
    windows = scored_windows(
        filter_valid_event_time(_read_lake(spark, data_dir)),
        rule,
        seconds,
        slide_seconds,
    )
    score = col("anomaly_score").alias("custom_score")
    return windows.select("vehicle_id", "window_start", "readings", score)


def rolling_reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 10-second aggregates for each vehicle and event time.

    Unlike the live job's windows, each frame ends at the current reading, so the features do not
    leak future data into a model. Only valid readings with a vehicle id are included.
    """
    return rolling.rolling_features(
        filter_valid_event_time(_read_lake(spark, data_dir))
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each vehicle's overlapping alert windows into episodes.

    A single fault raises an alert every five seconds. An episode reports it once, with its start
    and end times, alert window count and maximum mean vibration.
    """
    return spans.episodes(
        vibration_windows(filter_valid_event_time(_read_lake(spark, data_dir)))
    )


def stuck_sensor_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a vehicle's vibration sensor was stuck and could not raise a real alert.

    An episode is a sequence of overlapping or adjacent windows that contain only the value
    `stuck_at`.
    """
    return spans.stuck_episodes(filter_valid_event_time(_read_lake(spark, data_dir)))


def top_alerting_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top five vehicles by vibration alert count, to prioritize maintenance.

    Weeks start on Monday. `alert_share` is the fraction of a vehicle's windows with an alert, which
    distinguishes faulty vehicles from heavily used ones.
    """
    return fleet.weekly_top_alerting_vehicles(
        vibration_windows(filter_valid_event_time(_read_lake(spark, data_dir)))
    )


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings, reporting vibration load and the preceding gap.

    A session ends after more than a minute of inactivity. `high_readings` counts readings above the
    vibration threshold, and `gap_before_us` is null for a vehicle's first session.
    """
    return spans.operating_sessions(
        filter_valid_event_time(_read_lake(spark, data_dir))
    )


def vehicle_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's daily vibration with its baseline from the preceding week.

    This detects changes well before the fixed threshold is reached. `z_score` is null unless the
    baseline has at least three days and non-zero variance.
    """
    return wear.baseline_deviation(wear.daily_vibration(_read_lake(spark, data_dir)))


def vehicle_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's vibration trend, robust to outlier days and incorrect timestamps.

    `vib_per_day` is the median pairwise slope of the daily means (Theil-Sen), so vehicles with
    fewer than two days of data are excluded.
    """
    return wear.wear_trend(wear.daily_vibration(_read_lake(spark, data_dir)))


def vehicle_alert_forecast(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = FORECAST_DAYS
) -> DataFrame:
    """Return the predicted vibration alert probability and actual outcome per vehicle and day.

    The model is trained on data before the `days` range and each forecast uses only earlier
    readings, so the result is an out-of-sample backtest of day-ahead maintenance planning.
    """
    return forecast_alerts(filter_valid_event_time(_read_lake(spark, data_dir)), *days)


def vehicle_daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and running time per vehicle and UTC day, for usage-based maintenance.

    Positions at most a minute apart form a leg. Legs faster than 200 km/h are counted in `jumps`
    and excluded from the other aggregates.
    """
    return mileage.daily_mileage(filter_valid_event_time(_read_lake(spark, data_dir)))


def vehicle_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's operating envelope as approximate percentiles of every measure.

    Returns one row per vehicle and measure. The percentiles are observed finite values, taken from
    a quantile sketch to avoid sorting all of a vehicle's readings in a single partition.
    """
    return fleet.operating_envelopes(_read_lake(spark, data_dir))


def active_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active vehicles per day and over the trailing week.

    Returns one row per date that has a reading with a vehicle id. `readings` is exact, and the
    estimates are usually within 2%.
    """
    return fleet.active_vehicles(_read_lake(spark, data_dir))


def vibration_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vibration by grid cell to distinguish location effects from vehicle faults.

    Cells are 0.01 degrees wide. Each row has reading and distinct vehicle counts, both in total
    and above the vibration threshold.
    """
    return fleet.hotspots(_read_lake(spark, data_dir))


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into four operating modes and report each one's vibration exceedance rate.

    Only readings within the nominal ranges are clustered, so outliers cannot form their own
    cluster. Centroids are reported in the measures' original units.
    """
    return cluster_modes(_read_lake(spark, data_dir))


def fleet_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means by vehicle and month, with daily, monthly and overall fleet rollups.

    `grain` identifies the four aggregation levels. Means cover the finite values of readings with a
    valid date, weighting each reading equally.
    """
    return daily.period_rollup(_read_lake(spark, data_dir))


def lake_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's readings that are duplicated, invalid or missing a time or location.

    Used to identify units that need service. A reading can fail several checks, and `out_of_range`
    counts readings with a finite measure outside its nominal range.
    """
    return fleet.quality_report(_read_lake(spark, data_dir))


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into large files partitioned by date and return per-partition statistics.

    The stream writes one small file per vehicle and micro-batch, which slows historical scans. The
    counts and sums in each row can be reconciled against the source.
    """
    workspace = Workspace(spark, data_dir)
    return describe_partitions(compact_lake(workspace.lake, workspace.path("lake")))


def vehicle_history_extract(
    spark: SparkSession,
    data_dir: str,
    vehicle_id: str = FACTORY_DEFAULT_ID,
    period: tuple[datetime, datetime] = INCIDENT_PERIOD,
) -> DataFrame:
    """Partition the lake by vehicle, then extract one vehicle's readings for a period.

    Intended for incident review, so raw values and duplicates are preserved. The period is
    start-inclusive and end-exclusive.
    """
    return vehicle_history(
        Workspace(spark, data_dir).imported_lake(), vehicle_id, *period
    )
