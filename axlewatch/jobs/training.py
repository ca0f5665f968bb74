"""Training, retraining and promotion of the anomaly detection model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.functions.metrics import LABEL
from axlewatch.models.evaluation import evaluate_models, rank_models, run_metrics
from axlewatch.models.forest import IsolationForest, IsolationForestModel
from axlewatch.models.registry import RUN_METRICS, ModelRegistry
from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.daily import DAY_KEY
from axlewatch.operators.relational import lookup
from axlewatch.operators.validation import parse_snapshot_lines
from axlewatch.operators.windows import window_means
from axlewatch.runtime import materialize
from axlewatch.schemas import DAILY_MEANS, MEANS, SNAPSHOT
from axlewatch.sources.tables import FeatureSnapshot, Table


def train_and_register(
    feature_table: Table,
    registry: ModelRegistry,
    estimator: IsolationForest | None = None,
    held_out: Table | None = None,
) -> int:
    """Train and register an isolation forest, log the run and return the model version.

    Labels are used only for the logged metrics, which are computed on `held_out` if provided and
    on the training data otherwise.
    """
    return _train(
        feature_table.read(), held_out and held_out.read(), registry, estimator
    )[0]


def export_snapshot(feature_table: Table, snapshot: Table) -> None:
    """Overwrite the snapshot with the feature table's measure and label columns."""
    snapshot.replace(feature_table.read().select(SNAPSHOT.names))


def retrain(
    feature_table: Table,
    snapshot: Table,
    registry: ModelRegistry,
    estimator: IsolationForest | None = None,
    version: int | None = None,
) -> int:
    """Snapshot the features, train on the snapshot, register the model and log the run.

    The warehouse is read only once, and the snapshot records the training data. Returns the model
    version.
    """
    export_snapshot(feature_table, snapshot)
    return _train(materialize(snapshot.read()), None, registry, estimator, version)[0]


def retrain_with_gate(
    snapshot: FeatureSnapshot,
    feature_table: Table,
    registry: ModelRegistry,
    estimator: IsolationForest | None = None,
) -> DataFrame:
    """Train a candidate on a CSV snapshot and promote it if it outperforms the serving model.

    Both models are evaluated by F1 on the labelled features, and a tie keeps the incumbent. If no
    version has been promoted yet, the incumbent is promoted first so that the candidate is not
    served just because it is the highest version. Returns one row per model.
    """
    incumbent_version = registry.serving_version()
    models = {incumbent_version: registry.load(incumbent_version)}
    if registry.promoted_version() is None:
        registry.promote(incumbent_version)
    parsed_df = parse_snapshot_lines(snapshot.read_lines().select("line"))
    train_df = materialize(parsed_df.where(has_finite_inputs()))
    eval_df = materialize(feature_table.read())
    candidate_version, candidate_model = _train(train_df, eval_df, registry, estimator)
    models[candidate_version] = candidate_model

    metrics_df = materialize(evaluate_models(eval_df, models))
    f1_by_version = dict(metrics_df.select("model_version", "f1").collect())
    if f1_by_version[candidate_version] > f1_by_version[incumbent_version]:
        registry.promote(candidate_version)
    is_candidate = col("model_version") == candidate_version
    thresholds = {version: model.getThreshold() for version, model in models.items()}
    return metrics_df.select(
        when(is_candidate, "candidate").otherwise("incumbent").alias("role"),
        "model_version",
        when(is_candidate, train_df.count()).cast("long").alias("training_rows"),
        lookup(thresholds, "model_version").alias("threshold"),
        (col("true_positives") + col("false_negatives")).alias("positives"),
        "true_positives",
        "false_positives",
        "f1",
        (col("model_version") == registry.serving_version()).alias("serving"),
    )


def train_on_daily_means(daily_table: Table, registry: ModelRegistry) -> int:
    """Train an isolation forest on daily means and register it for scoring vehicle-days."""
    estimator = IsolationForest(inputCols=DAILY_MEANS, idCols=DAY_KEY)
    return registry.register(estimator.fit(daily_table.read()))


def train_on_window_means(lake: Table, registry: ModelRegistry) -> int:
    """Train an isolation forest on the lake's window means and register it.

    Window means need their own model because they have lower variance than individual readings.
    """
    windows_df = window_means(filter_valid_event_time(lake.read())).where(
        has_finite_inputs(MEANS)
    )
    train_df = materialize(
        windows_df.select(xxhash64("vehicle_id", "window").alias("key"), *MEANS)
    )
    return registry.register(
        IsolationForest(inputCols=MEANS, idCols=["key"]).fit(train_df)
    )


def promote_best_model(feature_table: Table, registry: ModelRegistry) -> DataFrame:
    """Promote the version with the best F1 on the labelled rows and return the full ranking."""
    if registry.latest_version() is None:
        raise LookupError("there is no model to promote")
    ranking_df = rank_models(feature_table.read(), registry.load_groups())
    ranking_df = materialize(ranking_df.withColumn("promoted", col("model_rank") == 1))
    registry.promote(ranking_df.where("promoted").first().model_version)
    return ranking_df


def _train(
    train_df: DataFrame,
    held_out: DataFrame | None,
    registry: ModelRegistry,
    estimator: IsolationForest | None,
    version: int | None = None,
) -> tuple[int, IsolationForestModel]:
    model, train_predictions_df = (estimator or IsolationForest()).fit_transform(
        train_df, LABEL
    )
    predictions_df = (
        train_predictions_df if held_out is None else model.transform(held_out)
    )
    metrics = run_metrics(predictions_df).first().asDict()
    metrics["training_rows"] = (
        metrics["scored_rows"] if held_out is None else train_predictions_df.count()
    )
    metrics.update(
        contamination=model.getContamination(), threshold=model.getThreshold()
    )
    version = registry.register(model, version)
    registry.record_run(version, {name: metrics[name] for name in RUN_METRICS.names})
    return version, model
