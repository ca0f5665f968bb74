import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from axlewatch.models.slopes import median_slope
from axlewatch.operators.fleet import active_vehicles
from axlewatch.plans.expected import load_expected_sql
from axlewatch.plans.lake import active_vehicles_approx, vehicle_quantiles_approx
from axlewatch.schemas import MEASURES
from tests.support import assert_same_rows, collect_records, run_sql

DATA_DIR_FIXTURES = ["data_dir", "awkward_dir", "empty_dir"]


def get_expected_lake_rows(source_dir: str):
    return (
        run_sql(source_dir, load_expected_sql("shared/lake"))
        .drop_columns("location")
        .to_pandas()
    )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_within_rank_tolerance(spark, request, data):
    source_dir = request.getfixturevalue(data)
    quantile_rows = collect_records(vehicle_quantiles_approx(spark, source_dir))
    values_by_key = {
        (vehicle_id, measure): np.sort(
            vehicle_pdf[measure][np.isfinite(vehicle_pdf[measure])]
        )
        for vehicle_id, vehicle_pdf in get_expected_lake_rows(source_dir).groupby(
            "vehicle_id"
        )
        for measure in MEASURES
    }
    assert len(quantile_rows) == sum(
        len(values) > 0 for values in values_by_key.values()
    )
    for row in quantile_rows:
        values = values_by_key[row["vehicle_id"], row["measure"]]
        assert row["value_count"] == len(values)
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = 1 + np.flatnonzero(values == row[name])
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_approx_active_vehicles_are_close_to_exact_counts(spark, request, data):
    source_dir = request.getfixturevalue(data)
    readings_pdf = get_expected_lake_rows(source_dir).dropna(
        subset=["vehicle_id", "reading_date"]
    )
    ids_by_day = {
        day: list(ids) for day, ids in readings_pdf.groupby("reading_date").vehicle_id
    }
    estimates = collect_records(
        active_vehicles_approx(spark, source_dir), "reading_date"
    )
    for row, reading_date in zip(estimates, sorted(ids_by_day), strict=True):
        ids_7d = {
            vehicle_id
            for day, ids in ids_by_day.items()
            if 0 <= (reading_date - day).days < 7
            for vehicle_id in ids
        }
        assert (row["reading_date"], row["readings"]) == (
            reading_date,
            len(ids_by_day[reading_date]),
        )
        assert row["vehicles_day"] == pytest.approx(
            len(set(ids_by_day[reading_date])), rel=0.03
        )
        assert row["vehicles_7d"] == pytest.approx(len(ids_7d), rel=0.03)


def test_large_fleet_estimates_are_unaffected_by_duplicates(spark):
    readings_df = spark.range(60_000).select(
        col("id").cast("string").alias("vehicle_id"),
        concat(lit("2025-01-0"), 1 + col("id") % 2).alias("timestamp"),
    )
    expected_df = active_vehicles(readings_df).drop("readings")
    actual_df = active_vehicles(readings_df.union(readings_df).coalesce(1)).drop(
        "readings"
    )
    assert_same_rows(actual_df, expected_df)
    last_row = collect_records(expected_df, "reading_date")[-1]
    assert (last_row["vehicles_day"], last_row["vehicles_7d"]) == pytest.approx(
        (30_000, 60_000), rel=0.03
    )


@settings(max_examples=25, deadline=None, database=None)
@given(st.integers(2, 400), st.integers(0, 1000), st.sampled_from([0, 1, 12]))
def test_median_slope_matches_median_of_pairwise_slopes(days, seed, decimals):
    rng = np.random.default_rng(seed)
    x = np.cumsum(rng.integers(1, 5, days))
    y = np.round(rng.normal(size=days) + x / 100, decimals)
    slopes = [(y[j] - y[i]) / (x[j] - x[i]) for j in range(days) for i in range(j)]
    assert median_slope(x, y) == pytest.approx(np.median(slopes), abs=1e-12)


@pytest.mark.parametrize("days", [256, 257, 2000])
@pytest.mark.parametrize("glitch", [1.0, 3.4e38, 1e300])
@pytest.mark.parametrize("noise", [0, 0.1])
def test_median_slope_is_robust_to_outlier_in_long_series(days, glitch, noise):
    x = np.arange(days)
    y = 1 + noise * (x / 100 + np.random.default_rng(days).normal(size=days))
    y[days // 3] = glitch
    start_idx, end_idx = np.triu_indices(days, 1)
    assert median_slope(x, y) == np.median(
        (y[end_idx] - y[start_idx]) / (end_idx - start_idx)
    )
