import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.jobs.nightly import run_nightly_refresh
from axlewatch.jobs.training import train_and_register
from axlewatch.models.evaluation import class_report
from axlewatch.models.registry import ModelRegistry
from axlewatch.operators.codec import decode, filter_valid_event_time
from axlewatch.operators.daily import daily_means
from axlewatch.operators.windows import scored_windows
from axlewatch.plans import scoring, shipments, streams, training
from axlewatch.plans.expected import load_expected_sql
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import (
    DAILY,
    DAILY_MEANS,
    MEANS,
    MEASURES,
    READING,
    SNAPSHOT,
    record,
)
from axlewatch.sources.dataset import FleetData
from axlewatch.sources.tables import FeatureSnapshot, FileTable
from tests import textbook_forest
from tests.support import (
    assert_same_rows,
    collect_matrix,
    collect_records,
    run_sql,
    collect_tuples,
)


class FlakyTable:
    """A table whose first `failures` reads fail."""

    def __init__(self, table, failures: int):
        self.table, self.failures = table, failures

    def __getattr__(self, name: str):
        self.failures -= 1
        if self.failures >= 0:
            raise OSError("the table is unavailable")
        return getattr(self.table, name)


@pytest.fixture(scope="module")
def fleet(spark, data_dir):
    return FleetData(spark, data_dir)


@pytest.fixture(scope="module")
def examples(fleet):
    """Return the IDs, features and labels of the rows with finite feature values."""
    rows = collect_matrix(
        fleet.features.read().where(has_finite_inputs()), "id", *MEASURES, "is_anomaly"
    )
    return rows[:, 0], rows[:, 1:4], rows[:, 4]


def compute_f1(flagged: np.ndarray, labels: np.ndarray) -> float:
    true_positives = np.sum(flagged & (labels == 1))
    return (
        2
        * true_positives
        / (true_positives + np.sum(flagged & (labels == 0)) + np.sum(labels == 1))
    )


def assert_matches_reference_forest(
    predictions_df, input_cols, prediction_col: str
) -> None:
    invalid_df = predictions_df.where(~has_finite_inputs(input_cols))
    assert set(collect_tuples(invalid_df, "isolation_score", prediction_col)) == {
        (None, None)
    }
    rows = collect_matrix(
        predictions_df.where(has_finite_inputs(input_cols)),
        *input_cols,
        "isolation_score",
        "threshold",
        prediction_col,
    )
    scores, thresholds, flags = rows[:, 3:].T
    assert thresholds == pytest.approx(np.quantile(scores, 0.95), rel=1e-12)
    assert np.array_equal(flags, scores > thresholds)
    assert np.abs(scores - textbook_forest.fit_and_score(rows[:, :3])).mean() < 0.02


def test_class_report_matches_hand_computed_metrics(spark):
    pairs = zip([1, 1, 1, 0, 0, 0, 0, 0, -1, 1], [1, 1, 0, 1, 1, 0, 0, 0, 1, None])
    rows = [{"is_anomaly": label, "anomaly": prediction} for label, prediction in pairs]
    predictions_df = dataframe_from_rows(
        spark, record(is_anomaly="integer", anomaly="integer"), rows
    )
    report_df = class_report(predictions_df.withColumn("anomaly", col("anomaly") == 1))
    assert {name: metrics for name, *metrics in collect_tuples(report_df)} == {
        "0": pytest.approx([3 / 4, 3 / 5, 2 / 3, 5, 5 / 8]),
        "1": pytest.approx([1 / 2, 2 / 3, 4 / 7, 3, 5 / 8]),
        "macro avg": pytest.approx([5 / 8, 19 / 30, 13 / 21, 8, 5 / 8]),
        "weighted avg": pytest.approx([21 / 32, 5 / 8, 53 / 84, 8, 5 / 8]),
    }


def test_logged_run_matches_reference_forest(spark, data_dir, examples):
    (run,) = collect_records(training.train_evaluate_register(spark, data_dir))
    _, features, labels = examples
    scores = textbook_forest.fit_and_score(features)
    threshold = np.quantile(scores, 0.95)
    assert (run["training_rows"], run["positives"]) == (
        len(features),
        np.sum(labels == 1),
    )
    assert run["flagged_rows"] == math.ceil((len(features) - 1) / 20)
    assert run["threshold"] == pytest.approx(threshold, abs=0.03)
    assert run["f1"] == pytest.approx(compute_f1(scores > threshold, labels), abs=0.1)


def test_runs_are_appended_and_support_holdout_evaluation(
    spark, folder, awkward_dir, fleet
):
    registry = ModelRegistry.named(spark, folder)
    training_table = FleetData(spark, awkward_dir).features
    for held_out in (None, fleet.features):
        train_and_register(training_table, registry, held_out=held_out)
    first_run, second_run = collect_records(registry.runs(), "model_version")
    assert [
        first_run[name] == second_run[name] for name in ("training_rows", "threshold")
    ] == [True, True]
    assert (
        second_run["model_version"],
        second_run["positives"] > first_run["positives"],
    ) == (2, True)


def test_each_fold_is_scored_by_forest_trained_on_other_folds(
    spark, data_dir, examples
):
    ids, features, labels = examples
    folds = collect_records(training.forest_cross_validation(spark, data_dir), "fold")
    for fold, row in zip(range(5), folds, strict=True):
        test_mask = ids % 5 == fold
        scores = textbook_forest.fit_and_score(features[~test_mask], features)
        threshold = np.quantile(scores[~test_mask], 0.95)
        assert row["training_rows"] == np.sum(~test_mask)
        assert row["test_rows"] == np.isin(labels[test_mask], [0, 1]).sum()
        assert row["threshold"] == pytest.approx(threshold, abs=0.04)
        assert row["f1"] == pytest.approx(
            compute_f1(scores[test_mask] > threshold, labels[test_mask]), abs=0.15
        )


def test_retraining_scores_unchanged_snapshot(spark, data_dir, fleet):
    predictions_df = training.retrain_from_snapshot(spark, data_dir)
    assert_same_rows(
        predictions_df.select(SNAPSHOT.names), fleet.features.read().drop("id")
    )
    assert_matches_reference_forest(predictions_df, MEASURES, "flagged")


def test_promotion_gate_compares_csv_trained_candidate_with_incumbent(
    spark, data_dir, examples
):
    candidate, incumbent = collect_records(
        training.retrain_promotion_gate(spark, data_dir), "role"
    )
    valid_rows_sql = f"FROM ({load_expected_sql('snapshot_load')}) WHERE {load_expected_sql('shared/usable')}"
    training_features = (
        run_sql(data_dir, valid_rows_sql).select(MEASURES).to_pandas().to_numpy(float)
    )
    expected_incumbent = run_sql(
        data_dir, f"{load_expected_sql('select_best_model')} ORDER BY 1"
    ).to_pylist()[-1]
    assert [incumbent[name] for name in ("model_version", "f1", "training_rows")] == [
        expected_incumbent["model_version"],
        pytest.approx(expected_incumbent["f1"]),
        None,
    ]
    _, features, labels = examples
    threshold = np.quantile(textbook_forest.fit_and_score(training_features), 0.95)
    flagged = textbook_forest.fit_and_score(training_features, features) > threshold
    assert candidate["model_version"] == incumbent["model_version"] + 1
    assert (candidate["training_rows"], candidate["positives"]) == (
        len(training_features),
        np.sum(labels == 1),
    )
    assert candidate["threshold"] == pytest.approx(threshold, abs=0.03)
    assert candidate["f1"] == pytest.approx(compute_f1(flagged, labels), abs=0.1)
    assert (
        candidate["serving"]
        == (candidate["f1"] > incumbent["f1"])
        != incumbent["serving"]
    )


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir", "empty_dir"])
def test_approximate_thresholds_flag_expected_fraction_of_lake(spark, request, data):
    dataset_dir = request.getfixturevalue(data)
    predictions_df = (
        ModelRegistry(spark, dataset_dir)
        .load()
        .transform(FleetData(spark, dataset_dir).lake.read())
    )
    scores = collect_matrix(
        predictions_df.where(has_finite_inputs()), "isolation_score"
    )[:, 0]
    threshold_rows = collect_tuples(scoring.forest_threshold_approx(spark, dataset_dir))
    assert [row[:2] for row in threshold_rows] == [
        (percent, len(scores)) for percent in (1, 5, 10)
    ]
    for percent, row_count, threshold in threshold_rows:
        rank = row_count * (1 - percent / 100)
        tolerance = row_count / 10_000 + 1
        assert (threshold is None) == (row_count == 0)
        assert (
            not row_count
            or (scores < threshold).sum() - tolerance
            <= rank
            <= (scores <= threshold).sum() + tolerance
        )


def test_pipeline_scores_daily_means_from_lake_and_topic(spark, data_dir, fleet):
    predictions_df = training.messages_to_verdicts(spark, data_dir)
    topic_df = decode(fleet.sensor_topic.read(), READING).select(READING.names)
    readings_df = fleet.lake.read().union(topic_df).replace("", None, "vehicle_id")
    assert_same_rows(predictions_df.select(DAILY.names), daily_means(readings_df))
    assert_matches_reference_forest(predictions_df, DAILY_MEANS, "anomaly")


def test_closed_stream_windows_are_scored_by_forest_trained_on_lake_windows(
    spark, data_dir, fleet
):
    predictions_df = streams.window_forest(spark, data_dir)
    closed_windows_sql = f"SELECT * EXCLUDE (anomaly_score) FROM ({load_expected_sql('stream_anomaly_job')})"
    expected = run_sql(
        data_dir, f"{closed_windows_sql} WHERE isfinite(avg_temp + avg_vib + avg_rpm)"
    )
    assert_same_rows(predictions_df.select(expected.column_names), expected)

    training_features = collect_matrix(
        scored_windows(filter_valid_event_time(fleet.lake.read())).where(
            has_finite_inputs(MEANS)
        ),
        *MEANS,
    )
    rows = collect_matrix(predictions_df, *MEANS, "isolation_score", "threshold")
    assert (
        np.abs(
            rows[:, 3] - textbook_forest.fit_and_score(training_features, rows[:, :3])
        ).mean()
        < 0.02
    )
    threshold = np.quantile(textbook_forest.fit_and_score(training_features), 0.95)
    assert rows[:, 4] == pytest.approx(threshold, abs=0.03)


def test_nightly_refresh_registers_next_model_version(spark, data_dir, fleet, examples):
    (summary,) = collect_records(
        training.nightly_refresh(spark, data_dir).drop("threshold")
    )
    assert summary == {
        "model_version": ModelRegistry(spark, data_dir).latest_version() + 1,
        "daily_rows": daily_means(fleet.lake.read()).count(),
        "readings": fleet.lake.read().count(),
        "snapshot_rows": fleet.features.read().count(),
        "training_rows": len(examples[0]),
        "flagged_rows": math.ceil((len(examples[0]) - 1) / 20),
    }


def test_stage_is_retried_once_and_failed_rebuild_skips_retraining(
    spark, folder, awkward_dir
):
    small_fleet = FleetData(spark, awkward_dir)
    registry = ModelRegistry.named(spark, folder)
    daily_table = FileTable(spark, f"{folder}/daily", DAILY)
    snapshot = FeatureSnapshot(spark, f"{folder}/snapshot")

    def run(failures: int) -> int:
        lake = FlakyTable(small_fleet.lake, failures)
        features = FlakyTable(small_fleet.features, failures)
        return run_nightly_refresh(
            lake, daily_table, features, snapshot, registry, retry_delay_seconds=0
        )

    with pytest.raises(OSError):
        run(failures=2)
    assert not snapshot.exists() and registry.latest_version() is None
    assert run(failures=1) == registry.latest_version() == 1
    assert_same_rows(daily_table.read(), daily_means(small_fleet.lake.read()))


@pytest.mark.parametrize(
    "query",
    [
        training.forest_fit,
        training.train_evaluate_register,
        training.retrain_from_snapshot,
        training.nightly_refresh,
        training.retrain_promotion_gate,
        training.messages_to_verdicts,
        training.forest_cross_validation,
        training.per_vehicle_forests,
        training.per_vehicle_verdicts,
        training.label_logistic_baseline,
        streams.window_forest,
        shipments.shipment_delay_regression,
        shipments.shipment_temperature_classifier,
        shipments.shipment_stream_forecast,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
