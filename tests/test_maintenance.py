"""Test the daily mileage and alert forecasts used for maintenance planning."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from axlewatch.functions.clock import utc_midnight
from axlewatch.models.alert_forecast import forecast_alerts
from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.mileage import daily_mileage
from axlewatch.plans.expected import load_expected_sql
from axlewatch.plans.lake import FORECAST_DAYS, vehicle_alert_forecast
from axlewatch.sources.dataset import FleetData
from tests.support import (
    assert_same_rows,
    reading,
    create_readings_df,
    run_sql,
    collect_tuples,
)

SECONDS_PER_DAY = 86_400
KM_PER_DEGREE = 111.19492664


def compute_roc_auc(scores, labels) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def test_mileage_spans_midnight_and_excludes_gps_jumps_and_long_gaps(spark):
    track = [
        (-20, 1.0),
        (-20, 7.0),
        (-20, 1.0),
        (10.5, 1.001),
        (70.5, 1.002),
        (71, 2.0),
    ]
    track += [(81, 2.001), (141.5, 2.002), (150, None)]
    readings = [
        reading(SECONDS_PER_DAY + second, location={"lat": lat, "lon": 0.0})
        for second, lat in track
    ]
    assert collect_tuples(
        daily_mileage(filter_valid_event_time(create_readings_df(spark, readings)))
    ) == [
        ("van-1", date(2025, 1, 1), 1, 0, 0.0, 0.0),
        ("van-1", date(2025, 1, 2), 5, 1, pytest.approx(0.003 * KM_PER_DEGREE), 100.5),
    ]


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir", "empty_dir"])
def test_every_known_vehicle_has_daily_forecast_and_label(spark, request, data):
    dataset_dir = request.getfixturevalue(data)
    forecasts = vehicle_alert_forecast(spark, dataset_dir).toArrow()
    labels = run_sql(dataset_dir, load_expected_sql("shared/alert_days")).drop_columns(
        "earlier_alert_days"
    )
    assert_same_rows(forecasts.drop_columns("probability"), labels)
    assert all(
        0 <= probability <= 1 for probability in forecasts["probability"].to_pylist()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_are_calibrated_and_outperform_alert_count_baseline(
    spark, data_root, scale
):
    dataset_dir = str(data_root / scale)
    forecasts = vehicle_alert_forecast(spark, dataset_dir).toPandas()
    alert_counts = run_sql(
        dataset_dir, load_expected_sql("shared/alert_days")
    ).to_pandas()
    baseline_auc = compute_roc_auc(
        alert_counts["earlier_alert_days"], alert_counts["alerted"]
    )
    assert (
        compute_roc_auc(forecasts["probability"], forecasts["alerted"])
        > baseline_auc + 0.01
    )
    assert forecasts["probability"].mean() == pytest.approx(
        forecasts["alerted"].mean(), abs=0.02
    )


def test_forecast_has_no_leakage_from_same_day_or_future_data(spark, data_dir):
    readings_df = filter_valid_event_time(FleetData(spark, data_dir).lake.read())
    cutoff_date = date(2025, 2, 22)
    full_history_df, point_in_time_df = (
        forecast_alerts(df, *FORECAST_DAYS)
        .where(col("forecast_date") <= cutoff_date)
        .drop("alerted")
        for df in (
            readings_df,
            readings_df.where(col("event_time") < utc_midnight(cutoff_date)),
        )
    )
    assert_same_rows(full_history_df, point_in_time_df)
