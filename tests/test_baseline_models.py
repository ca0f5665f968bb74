import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.functions.metrics import is_labelled
from axlewatch.models.logistic import TERMS, fit_logistic
from axlewatch.models.shipments import (
    INPUT_COLUMNS,
    TEMPERATURE_ANOMALY,
    ShipmentForecaster,
    fit_delay_model,
    split_by_time,
    with_predicted_delay,
)
from axlewatch.operators.codec import decode
from axlewatch.operators.shipments import DELAY_COLUMN
from axlewatch.plans import shipments
from axlewatch.plans.lake import operating_modes
from axlewatch.plans.training import label_logistic_baseline
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import MEASURES, MESSAGE_KEY, SHIPMENT, SNAPSHOT
from axlewatch.sources.dataset import FleetData
from tests.support import collect_matrix, collect_tuples


def assert_zero_gradient(coefficients_df, features_df) -> None:
    rows = collect_matrix(
        features_df.where(has_finite_inputs() & is_labelled()), *SNAPSHOT.names
    )
    points, labels = rows[:, :3], rows[:, 3]
    stddev = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    design_matrix = np.c_[np.ones(len(rows)), (points - points.mean(axis=0)) / stddev]
    coefficient_by_term = dict(collect_tuples(coefficients_df, "term", "coefficient"))
    weights = np.array([coefficient_by_term[term] for term in TERMS])
    errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
    gradient = design_matrix.T @ errors / len(rows) + 0.01 * np.r_[0, weights[1:]]
    assert np.abs(gradient).max() < 1e-10


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir"])
def test_logistic_regression_converges_to_zero_gradient(spark, request, data):
    source_dir = request.getfixturevalue(data)
    features_df = FleetData(spark, source_dir).features.read()
    assert_zero_gradient(label_logistic_baseline(spark, source_dir), features_df)


def test_logistic_regression_handles_separable_labels_constant_features_and_single_class(
    spark,
):
    rows = [
        {"temperature": 0.1, "vibration": float(n), "rpm": 7, "is_anomaly": int(n > 27)}
        for n in range(30)
    ]
    features_df = dataframe_from_rows(spark, SNAPSHOT, rows)
    assert_zero_gradient(fit_logistic(features_df), features_df)
    assert fit_logistic(features_df.where("is_anomaly = 0")).isEmpty()


@pytest.mark.parametrize("data", ["data_dir", "awkward_dir", "empty_dir"])
def test_operating_modes_match_reference_kmeans(spark, request, data):
    source_dir = request.getfixturevalue(data)
    low = np.array([70, 0.1, 500])
    high = np.array([120, 5.0, 6000])
    rows = collect_matrix(FleetData(spark, source_dir).lake.read(), *MEASURES)
    rows = rows[((rows >= low) & (rows <= high)).all(axis=1)]
    points = (rows - low) / (high - low)
    centroids = np.array([[n / 8] * 3 for n in (1, 3, 5, 7)])
    for _ in range(10):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = (
            distances <= distances.min(axis=1, keepdims=True) + 1e-12
        ).argmax(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    counts = [
        np.bincount(subset, minlength=4)
        for subset in (assignments, assignments[rows[:, 1] > 3])
    ]
    expected = np.column_stack([range(4), low + centroids * (high - low), *counts])
    assert np.array(
        collect_tuples(operating_modes(spark, source_dir))
    ) == pytest.approx(expected, rel=1e-10)


def compute_risk_factor_baseline(
    spark, data_dir: str, label_col: str
) -> tuple[pd.Series, pd.Series]:
    """Return test labels and baseline predictions: the mean training label per risk factor."""
    events_df = FleetData(spark, data_dir).shipments.read()
    train_pdf, test_pdf = (
        split_df.select("risk_factor", col(label_col).cast("double"))
        .toArrow()
        .to_pandas()
        .fillna("?")
        for split_df in split_by_time(events_df, label_col, shipments.TEST_SPLIT_CUTOFF)
    )
    means = train_pdf.groupby("risk_factor")[label_col].mean()
    return test_pdf[label_col], test_pdf.risk_factor.map(means).fillna(
        train_pdf[label_col].mean()
    )


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_shipment_models_beat_risk_factor_baseline_on_test_split(
    spark, data_root, scale
):
    source_dir = str(data_root / scale)
    actual, baseline = compute_risk_factor_baseline(spark, source_dir, DELAY_COLUMN)
    predictions_df = shipments.shipment_delay_regression(spark, source_dir)
    delays, predicted_delays = collect_matrix(
        predictions_df, DELAY_COLUMN, "predicted_delay"
    ).T
    assert len(delays) == len(actual)
    assert np.mean((delays - predicted_delays) ** 2) < np.mean((actual - baseline) ** 2)

    predictions_df = shipments.shipment_temperature_classifier(spark, source_dir)
    labels, probabilities = collect_matrix(
        predictions_df, TEMPERATURE_ANOMALY, "probability"
    ).T
    baseline_auc = compute_roc_auc(
        *compute_risk_factor_baseline(spark, source_dir, TEMPERATURE_ANOMALY)
    )
    assert compute_roc_auc(labels, probabilities) > baseline_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_shipment_models_handle_null_and_unseen_inputs(spark, awkward_dir):
    forecaster = ShipmentForecaster.fit(FleetData(spark, awkward_dir).shipments.read())
    unseen_row = {
        **dict.fromkeys(INPUT_COLUMNS, "unheard of"),
        "estimated_delivery_days": 99,
    }
    events_df = dataframe_from_rows(
        spark, SHIPMENT, [{}, unseen_row, {**unseen_row, DELAY_COLUMN: 300}]
    )
    forecasts = collect_matrix(
        forecaster.transform(events_df), "predicted_delay", "probability"
    )
    assert np.isfinite(forecasts).all() and np.array_equal(forecasts[1], forecasts[2])


@pytest.mark.parametrize(("delay", "anomaly"), [(0, False), (40, True)])
def test_single_training_label_yields_constant_prediction(spark, delay, anomaly):
    train_df = dataframe_from_rows(
        spark, SHIPMENT, [{DELAY_COLUMN: delay, TEMPERATURE_ANOMALY: anomaly}]
    )
    events_df = dataframe_from_rows(spark, SHIPMENT, [{"carrier": "Swift"}])
    forecasts_df = ShipmentForecaster.fit(train_df).transform(events_df)
    assert collect_tuples(forecasts_df, "predicted_delay", "probability") == [
        (delay, float(anomaly))
    ]


def test_stream_forecasts_beat_naive_baselines(spark, data_dir):
    events_df = decode(FleetData(spark, data_dir).shipment_topic.read(), SHIPMENT)
    forecasts_df = shipments.shipment_stream_forecast(spark, data_dir)
    assert forecasts_df.count() == events_df.dropna(subset=["shipment_id"]).count()
    labelled_df = forecasts_df.join(
        events_df.dropna(subset=[DELAY_COLUMN, TEMPERATURE_ANOMALY]), list(MESSAGE_KEY)
    )
    delays, predicted_delays = collect_matrix(
        labelled_df, DELAY_COLUMN, "predicted_delay"
    ).T
    assert np.mean((delays - predicted_delays) ** 2) < np.var(delays)
    assert (
        compute_roc_auc(
            *collect_matrix(labelled_df, TEMPERATURE_ANOMALY, "probability").T
        )
        > 0.6
    )


def test_delay_model_learns_rare_category_in_high_cardinality_column(spark):
    risk_factor_expr = (
        "CASE WHEN id < 40 THEN 'flood' ELSE concat('note ', id) END AS risk_factor"
    )
    null_exprs = [f"CAST(NULL AS STRING) AS {name}" for name in INPUT_COLUMNS[:-1]]
    delay_expr = f"IF(id < 40, 300, 0) AS {DELAY_COLUMN}"
    train_df = spark.range(300_000).selectExpr(
        "id", *null_exprs, risk_factor_expr, delay_expr
    )
    predictions_df = with_predicted_delay(
        train_df.where("id IN (0, 299999)"), fit_delay_model(train_df)
    )
    (_, flood_delay), (_, typical_delay) = collect_tuples(
        predictions_df, "id", "predicted_delay"
    )
    assert flood_delay > 200 and abs(typical_delay) < 5
