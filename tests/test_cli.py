import shlex

import pytest
from pyspark.sql import functions as F

from axlewatch.cli import main
from axlewatch.cli.choices import SCORERS, WATCH_JOBS
from axlewatch.models.registry import ModelRegistry
from axlewatch.sources.dataset import FleetData
from tests.awkward_fleet import BUSY_VEHICLE
from tests.support import collect_tuples


@pytest.fixture
def run(spark, folder, awkward_dir):
    """Return a CLI runner that expands IN to a data directory and OUT to a new, empty directory."""
    placeholders = {"IN": awkward_dir, "OUT": folder}

    def expand_placeholder(arg: str) -> str:
        prefix, separator, rest = arg.partition("/")
        return placeholders.get(prefix, prefix) + separator + rest

    return lambda *parts: main(
        [expand_placeholder(arg) for arg in shlex.split(" ".join(parts))]
    )


def test_publish_to_warehouse_end_to_end(spark, folder, awkward_dir, run, capsys):
    run("publish --source IN/raw_readings.parquet --topic OUT/topic")
    run(
        "feed --folder IN/raw_readings.parquet --topic OUT/topic --checkpoint OUT/fed --once"
    )
    run(
        "live --topic OUT/topic --lake OUT/lake --documents OUT/documents",
        "--checkpoint OUT/live --progress OUT/progress --starting earliest --once",
    )
    run("lag --topic OUT/topic --progress OUT/progress")
    run("repair --topic OUT/topic --documents OUT/documents")
    run("load-daily --lake OUT/lake --daily OUT/daily")
    run("load-alerts --documents OUT/documents --alerts OUT/alerts --load-no 1")
    run("compact --lake OUT/lake --output OUT/by_date")
    run("expire --lake OUT/lake --daily OUT/daily --before 2025-02-15")
    run("compact --lake OUT/lake")
    run("retired --table OUT/lake")

    published_count = 2 * FleetData(spark, awkward_dir).lake.read().count()
    assert (
        spark.read.parquet(f"{folder}/daily").agg(F.sum("readings_count")).first()[0]
        == published_count
    )
    assert spark.read.parquet(f"{folder}/by_date").count() == published_count
    assert spark.read.parquet(f"{folder}/alerts").count() > 0
    stdout = capsys.readouterr().out
    assert stdout.count(f"|{published_count} ") == 2 and "repaired 0 windows" in stdout
    assert stdout.count(f"{folder}/lake/segment=") == 1


def test_training_to_scoring_end_to_end(spark, folder, awkward_dir, run, capsys):
    features_arg = "--features IN/features.parquet"
    registry_arg = "--registry OUT/models/detector"
    run("train", features_arg, registry_arg, "--contamination 0.1")
    run(
        "nightly --lake IN/raw_readings.parquet --daily OUT/daily --snapshot OUT/snapshot",
        f"{features_arg} {registry_arg} --retry-delay 0",
    )
    run("append-features --snapshot OUT/snapshot --features OUT/features")
    run(
        "retrain --features OUT/features --snapshot OUT/snapshot --seed 1", registry_arg
    )
    run("promote", features_arg, registry_arg)
    run("challenge --snapshot OUT/snapshot", features_arg, registry_arg)
    for _ in range(2):
        run(
            "score --requests IN/predict_requests.parquet --answers OUT/answers",
            registry_arg,
        )

    assert "registered version 3" in capsys.readouterr().out
    requests_df = FleetData(spark, awkward_dir).requests.read()
    assert spark.read.parquet(f"{folder}/answers").count() == requests_df.count()
    assert (
        spark.read.parquet(f"{folder}/models/detector/training_runs.parquet").count()
        == 4
    )


def test_append_features_skips_invalid_csv_lines_and_preserves_order(
    spark, tmp_path, run
):
    # These synthetic files intentionally contain malformed lines.
    header = "temperature,vibration,rpm,is_anomaly"
    lines = [
        header,
        "95.5,1.0,2140.0,1.0\r",
        "90,hot,2000,0",
        "a remark",
        header,
        "",
        "80,,7,0",
    ]
    (tmp_path / "delivered").mkdir()
    (tmp_path / "delivered/a.csv").write_text(
        "\n".join([*lines, "1.0E-5,Infinity,8,0"])
    )
    (tmp_path / "delivered/b.csv").write_text("70,2,1,\n")
    run("append-features --snapshot OUT/delivered --features OUT/strict")
    run("append-features --snapshot OUT/delivered --features OUT/lenient --any-number")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/strict")) == [
        (1, 95.5, 1.0, 2140, 1),
        (2, 80.0, None, 7, 0),
        (3, 70.0, 2.0, 1, None),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/lenient"))[2] == (
        3,
        1e-5,
        float("inf"),
        8,
        0,
    )


def test_follow_flag_scores_with_promoted_model_version(
    spark, folder, awkward_dir, run
):
    registry = ModelRegistry(spark, awkward_dir).copy_to(
        ModelRegistry(spark, f"{folder}/models")
    )
    registry.promote(5)
    registry.promote(2)
    run("roll-back --registry OUT/models")
    for name, command in {
        "served": "serve --inbox IN/predict_requests.parquet",
        "judged": "judge --subject readings --topic IN/sensor_messages.parquet --starting earliest",
    }.items():
        path_args = f"--registry OUT/models --output OUT/{name} --checkpoint OUT/{name}-checkpoint"
        run(command, path_args, "--follow --once")
        assert set(
            collect_tuples(spark.read.parquet(f"{folder}/{name}"), "model_version")
        ) == {(5,)}


def test_follow_flag_is_supported_for_windows_but_not_alerts(spark, folder, run):
    run("train-windows --lake IN/raw_readings.parquet --registry OUT/models")
    options = (
        "--topic IN/sensor_messages.parquet --registry OUT/models --output OUT/table",
        "--checkpoint OUT/checkpoint --starting earliest --follow --once",
    )
    run("judge --subject windows", *options)
    assert set(
        collect_tuples(spark.read.parquet(f"{folder}/table"), "model_version")
    ) == {(1,)}
    with pytest.raises(ValueError, match="--follow"):
        run("judge --subject alerts", *options)


@pytest.mark.parametrize("watcher", WATCH_JOBS)
def test_each_watch_job_writes_output(spark, folder, run, watcher):
    topic = "shipment" if watcher.startswith("shipment") else "sensor"
    run(
        f"watch --watcher {watcher} --topic IN/{topic}_messages.parquet",
        "--output OUT/table --checkpoint OUT/checkpoint --starting earliest --once",
    )
    subdir = "/quarantine" if watcher == "quarantine" else ""
    assert not spark.read.parquet(f"{folder}/table{subdir}").isEmpty()


@pytest.mark.parametrize("subject", SCORERS)
def test_each_scorer_writes_output(spark, folder, run, subject):
    registry_arg = "--registry OUT/models" if subject == "windows" else "--registry IN"
    if subject == "windows":
        run("train-windows --lake IN/raw_readings.parquet", registry_arg)
    run(
        f"judge --subject {subject} --topic IN/sensor_messages.parquet {registry_arg}",
        "--output OUT/table --checkpoint OUT/checkpoint --starting earliest --once",
    )
    assert not spark.read.parquet(f"{folder}/table").isEmpty()


def test_forecast_scores_topic_with_saved_shipment_models(spark, folder, run):
    run("train-shipments --shipments IN/shipment_events.parquet --models OUT/models")
    run(
        "forecast --topic IN/shipment_messages.parquet --models OUT/models",
        "--output OUT/table --checkpoint OUT/checkpoint --starting earliest --once",
    )
    assert not spark.read.parquet(f"{folder}/table").dropna().isEmpty()


def test_train_vehicles_skips_vehicles_with_insufficient_data(spark, folder, run):
    run("train-vehicles --lake IN/raw_readings.parquet --output OUT/forests")
    assert collect_tuples(spark.read.parquet(f"{folder}/forests"), "vehicle_id") == [
        (BUSY_VEHICLE,)
    ]


def test_serve_output_matches_named_query(spark, folder, run):
    run("query stream_model_rollover --data IN --output OUT/queried")
    run(
        "serve --inbox IN/predict_requests.parquet --registry IN",
        "--output OUT/served --checkpoint OUT/checkpoint --once",
    )
    served_df, query_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("served", "queried")
    )
    assert sorted(served_df.drop("batch").collect()) == sorted(query_df.collect())


def test_missing_required_argument_is_reported(run, capsys):
    with pytest.raises(SystemExit):
        run("load-daily --lake IN/raw_readings.parquet")
    assert "--daily" in capsys.readouterr().err
