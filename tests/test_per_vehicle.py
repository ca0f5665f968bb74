import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.models.per_vehicle import (
    VehicleModels,
    fit_per_vehicle,
    score_per_vehicle,
)
from axlewatch.plans.training import per_vehicle_forests, per_vehicle_verdicts
from axlewatch.schemas import MEASURES, MESSAGE_KEY
from axlewatch.sources.dataset import FleetData
from tests import textbook_forest
from tests.support import (
    NAN,
    assert_same_rows,
    collect_matrix,
    reading,
    create_readings_df,
    collect_records,
    collect_tuples,
)

ROWS_PER_TASK = 600
VEHICLE_ROW_COUNTS = {"busy": 2500, "quiet": 256, "new": 255, None: 300}


@pytest.fixture(scope="module")
def readings(spark):
    rng = np.random.default_rng(2)
    rows = [
        reading(
            n,
            round(rng.gamma(2), 2),
            vehicle_id,
            rpm=int(rng.normal(10 * row_count, 9)),
        )
        for vehicle_id, row_count in VEHICLE_ROW_COUNTS.items()
        for n in range(row_count)
    ]
    return create_readings_df(
        spark, [*rows, reading(-1, NAN, "new"), reading(-1, None, "busy")]
    )


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory, readings):
    table = VehicleModels(spark, str(tmp_path_factory.mktemp("vehicles") / "models"))
    table.replace(fit_per_vehicle(readings, task_rows=ROWS_PER_TASK))
    return table


@pytest.mark.parametrize("vehicle_id", ["busy", "quiet"])
def test_stored_model_reproduces_training_metrics_with_or_without_sharding(
    readings, models, vehicle_id
):
    vehicle_filter = col("vehicle_id") == vehicle_id
    predictions_df = models.load(vehicle_id).transform(
        readings.where(vehicle_filter & has_finite_inputs())
    )
    scored_matrix = collect_matrix(predictions_df, *MEASURES, "isolation_score")
    (metrics,), scores = (
        collect_records(models.read().where(vehicle_filter).drop("trees")),
        scored_matrix[:, 3],
    )
    assert metrics["training_rows"] == VEHICLE_ROW_COUNTS[vehicle_id]
    assert metrics["threshold"] == pytest.approx(np.quantile(scores, 0.95), rel=1e-12)
    assert metrics["mean_score"] == pytest.approx(scores.mean(), rel=1e-12)
    assert metrics["flagged_rows"] == np.count_nonzero(scores > metrics["threshold"])
    assert (
        np.abs(scores - textbook_forest.fit_and_score(scored_matrix[:, :3])).mean()
        < 0.02
    )


def test_vehicles_with_too_few_readings_have_no_model(models):
    assert collect_tuples(models.read(), "vehicle_id") == [("busy",), ("quiet",)]
    with pytest.raises(LookupError):
        models.load("new")


def test_model_is_independent_of_row_order_and_other_vehicles(readings, models):
    subset_df = readings.where(col("vehicle_id") != "new").repartition(3, "rpm")
    refitted_df = fit_per_vehicle(subset_df, task_rows=ROWS_PER_TASK)
    assert_same_rows(refitted_df.drop("trees"), models.read().drop("trees"))


def test_sharded_and_unsharded_training_produce_same_model(spark, readings):
    signed_zeros_df = create_readings_df(
        spark, [reading(0, zero, "quiet") for zero in (0.0, -0.0)] * 150
    )
    sharded, unsharded = (
        fit_per_vehicle(readings.union(signed_zeros_df), task_rows=task_rows)
        .orderBy("vehicle_id")
        .toArrow()
        for task_rows in (256, 2500)
    )
    assert sharded["trees"].to_pylist() == unsharded["trees"].to_pylist()
    assert sharded["threshold"] == unsharded["threshold"]
    assert_same_rows(sharded.drop_columns("trees"), unsharded.drop_columns("trees"))


def test_each_reading_is_scored_by_its_vehicle_model(readings, models):
    key_cols = ("vehicle_id", "timestamp")
    predictions_df = score_per_vehicle(readings, models.read(), key_cols, ROWS_PER_TASK)
    actual = collect_tuples(predictions_df, *key_cols, "isolation_score", "anomaly")
    expected = []
    for vehicle_id in ("busy", "quiet"):
        expected_df = models.load(vehicle_id).transform(
            readings.where(col("vehicle_id") == vehicle_id)
        )
        expected += collect_tuples(expected_df, *key_cols, "isolation_score", "anomaly")
    assert [row for row in actual if row[0] in ("busy", "quiet")] == expected
    assert [row[2:] for row in actual if row[0] in ("new", None)] == [
        (None, None)
    ] * 556


def test_models_are_shuffled_once_in_packed_form(readings, models, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    score_per_vehicle(readings, models.read(), ["timestamp"], ROWS_PER_TASK).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffled_cols = re.findall(r"\) Exchange\nInput .*(trees#\d+)", plan)
    packed_cols = re.findall(r"\) MapInArrow\n.*\nArguments: .*(trees#\d+)", plan)
    assert len(shuffled_cols) == 1 and shuffled_cols == packed_cols


def test_predictions_are_unchanged_when_fleet_exceeds_broadcast_limit(
    readings, models, monkeypatch
):
    def collect_predictions():
        predictions_df = score_per_vehicle(
            readings, models.read(), ["timestamp"], ROWS_PER_TASK
        )
        return collect_tuples(
            predictions_df, "vehicle_id", "timestamp", "isolation_score", "anomaly"
        )

    expected = collect_predictions()
    monkeypatch.setattr("axlewatch.models.per_vehicle.BROADCAST_ROWS", 1)
    assert collect_predictions() == expected


def test_dataset_anomaly_rate_approximates_contamination(spark, data_dir):
    fleet = FleetData(spark, data_dir)
    models_df = per_vehicle_forests(spark, data_dir)
    counts_df = (
        fleet.lake.read()
        .where(has_finite_inputs())
        .groupBy("vehicle_id")
        .count()
        .dropna()
    )
    assert collect_tuples(models_df, "vehicle_id", "training_rows") == collect_tuples(
        counts_df.where("count >= 256")
    )
    for _, training_rows, threshold, mean_score, flagged_rows in collect_tuples(
        models_df
    ):
        assert 0 < mean_score < threshold < 1
        assert 0 <= math.ceil((training_rows - 1) / 20) - flagged_rows <= 2

    predictions_df = per_vehicle_verdicts(spark, data_dir)
    assert collect_tuples(predictions_df, *MESSAGE_KEY) == collect_tuples(
        fleet.sensor_topic.read(), *MESSAGE_KEY
    )
    assert 0.02 < predictions_df.agg(avg(col("anomaly").cast("int"))).first()[0] < 0.3
