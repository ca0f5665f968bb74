"""Training jobs, from a single model fit to the end-to-end ingestion and scoring pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from axlewatch.jobs.nightly import run_nightly_refresh
from axlewatch.jobs.training import (
    retrain,
    retrain_with_gate,
    train_and_register,
    train_on_daily_means,
)
from axlewatch.jobs.warehouse import load_daily_table
from axlewatch.models.evaluation import cross_validate
from axlewatch.models.forest import IsolationForest, IsolationForestModel
from axlewatch.models.logistic import fit_logistic
from axlewatch.models.per_vehicle import (
    VehicleModels,
    fit_per_vehicle,
    score_per_vehicle,
)
from axlewatch.models.registry import RUN_METRICS
from axlewatch.operators.codec import decode
from axlewatch.plans.workspace import Workspace, empty_if_no_model
from axlewatch.schemas import (
    DAILY,
    MEASURES,
    MESSAGE_KEY,
    READING,
    SNAPSHOT,
    fields_of,
    record,
)
from axlewatch.sources.tables import FeatureSnapshot
from axlewatch.streaming.live import archive_readings

_SCORE_FIELDS = {"isolation_score": "double", "threshold": "double"}
_REFRESH_SUMMARY = record(
    model_version="long",
    daily_rows="long",
    readings="long",
    snapshot_rows="long",
    training_rows="long",
    threshold="double",
    flagged_rows="long",
)
_PROMOTION_GATE_RESULT = record(
    role="string",
    model_version="long",
    **fields_of(RUN_METRICS, "training_rows", "threshold", "positives"),
    **fields_of(RUN_METRICS, "true_positives", "false_positives", "f1"),
    serving="boolean",
)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the features and return each node with the ids of its rows.

    Useful for inspecting how rows are isolated. Each tree's root is node 1. At node i, values
    <= `split_value` go to node 2i and the rest to node 2i + 1. Leaves have a null `feature`.
    """
    nodes = IsolationForest(idCols=["id"]).trace(
        Workspace(spark, data_dir).features.read()
    )
    return nodes.withColumns(
        {
            "tree_no": col("tree_no").cast("int"),
            "row_ids": array_join(col("row_ids").cast("array<string>"), ","),
        }
    )


@empty_if_no_model(RUN_METRICS)
def train_evaluate_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and register a model on the feature table, and return the logged run.

    Labels are used only for evaluation. The result is a single row with the threshold, the number
    of flagged training rows, and the precision, recall and F1 for the anomaly class.
    """
    workspace = Workspace(spark, data_dir)
    registry = workspace.new_registry()
    train_and_register(workspace.features, registry, IsolationForest(idCols=["id"]))
    return registry.runs()


@empty_if_no_model(record(**fields_of(SNAPSHOT), **_SCORE_FIELDS, flagged="boolean"))
def retrain_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on a CSV snapshot of the features, and score the snapshot with the stored model.

    Every feature row is returned with the model's threshold. Rows with invalid features have a
    null score and flag.
    """
    workspace = Workspace(spark, data_dir)
    registry = workspace.new_registry()
    snapshot = FeatureSnapshot(spark, workspace.path("snapshot"))
    model = registry.load(retrain(workspace.features, snapshot, registry))
    return _with_predictions(snapshot.read(), model).withColumnRenamed(
        "anomaly", "flagged"
    )


@empty_if_no_model(_REFRESH_SUMMARY)
def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily table, train the next model version, and return a run summary.

    Retraining starts only after a successful rebuild. The summary is a single row with the daily
    table and snapshot row counts, and the new model's version, threshold and flagged row count.
    """
    workspace = Workspace(spark, data_dir)
    daily_table = workspace.new_table("daily", DAILY)
    registry = workspace.new_registry()
    snapshot = FeatureSnapshot(spark, workspace.path("snapshot"))
    version = run_nightly_refresh(
        workspace.lake,
        daily_table,
        workspace.features,
        snapshot,
        registry,
        version=workspace.models.next_version(),
        retry_delay_seconds=0,
    )
    daily_row_count, reading_count = (
        daily_table.read().agg(F.count("*"), F.sum("readings_count")).first()
    )
    counts = {"daily_rows": daily_row_count, "readings": reading_count or 0}
    counts["snapshot_rows"] = snapshot.read().count()
    return registry.runs().withColumns(
        {name: lit(count) for name, count in counts.items()}
    )


@empty_if_no_model(_PROMOTION_GATE_RESULT)
def retrain_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the incoming CSV files and promote the new model only if it performs better.

    Returns one row each for the `incumbent` and the `candidate`, with counts and F1 on the labelled
    features, which are held out from the candidate's training data. `serving` marks the model that
    scoring jobs will load next.
    """
    workspace = Workspace(spark, data_dir)
    incoming_snapshot = FeatureSnapshot(spark, workspace.path("delivered"))
    incoming_snapshot.write_lines(workspace.csv_lines.read())
    return retrain_with_gate(
        incoming_snapshot,
        workspace.features,
        workspace.models.copy_to(workspace.new_registry()),
    )


@empty_if_no_model(record(**fields_of(DAILY), **_SCORE_FIELDS, anomaly="boolean"))
def messages_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sensor topic, load the daily table, train on it and score every vehicle-day.

    Runs the pipeline end to end over both the existing lake and the new messages. Days with a
    non-finite mean have a null score.
    """
    workspace = Workspace(spark, data_dir)
    lake = workspace.imported_lake()
    workspace.replay_sensors(lambda consumer: archive_readings(consumer, lake))
    daily_table = workspace.new_table("daily", DAILY)
    registry = workspace.new_registry()
    load_daily_table(lake, daily_table)
    return _with_predictions(
        daily_table.read(), registry.load(train_on_daily_means(daily_table, registry))
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the isolation forest with five-fold cross-validation.

    Rows are assigned to folds by id. Returns one row per fold with the threshold of a forest fitted
    on the other four, and that forest's counts and metrics on the held-out fold.
    """
    return cross_validate(Workspace(spark, data_dir).features.read())


def per_vehicle_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a forest for each vehicle with enough readings, and return model summaries.

    What is normal for one vehicle may be a fault in another, so each forest is fitted
    independently. A vehicle needs at least 256 valid readings.
    """
    models = _vehicle_models(Workspace(spark, data_dir))
    return models.select(
        "vehicle_id", "training_rows", "threshold", "mean_score", "flagged_rows"
    )


def per_vehicle_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor message with a forest trained on that vehicle's archived readings.

    The score and prediction are null if the reading is invalid or the vehicle has no model.
    """
    workspace = Workspace(spark, data_dir)
    columns = ("vehicle_id", *MEASURES)
    readings = decode(workspace.sensor_topic.read(), READING, columns).select(
        *MESSAGE_KEY, *columns
    )
    return score_per_vehicle(readings, _vehicle_models(workspace), MESSAGE_KEY).drop(
        *MEASURES
    )


def label_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of the inspectors' label on the measures and return coefficients.

    Measures are standardized so that the coefficients are comparable. Returns one row per measure
    and one for the intercept.
    """
    return fit_logistic(Workspace(spark, data_dir).features.read())


def _with_predictions(df: DataFrame, model: IsolationForestModel) -> DataFrame:
    return model.transform(df).withColumn("threshold", lit(model.getThreshold()))


def _vehicle_models(workspace: Workspace) -> DataFrame:
    models = VehicleModels(workspace.spark, workspace.path("vehicle_models"))
    models.replace(fit_per_vehicle(workspace.lake.read()))
    return models.read()
