"""Evaluation of the registered models and the vibration rule against the feature table."""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.functions.metrics import is_labelled
from axlewatch.jobs.training import promote_best_model
from axlewatch.models import evaluation
from axlewatch.operators.relational import union_sequentially
from axlewatch.plans.workspace import Workspace


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's per-class precision, recall, F1 and support, plus accuracy.

    Only valid rows labelled 0 or 1 are included. Always returns four rows: `0`, `1`, `macro avg`
    and `weighted avg`. A ratio with a zero denominator is reported as 0.
    """
    workspace = Workspace(spark, data_dir)
    labelled = workspace.features.read().where(is_labelled())
    return evaluation.class_report(workspace.models.load().transform(labelled))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all model versions by F1 and promote the best one in a copy of the registry.

    Each version is evaluated on the labelled features at its own threshold. Ties are broken in
    favour of the higher version.
    """
    workspace = Workspace(spark, data_dir)
    return promote_best_model(
        workspace.features, workspace.models.copy_to(workspace.new_registry())
    )


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each model version.

    Both metrics are threshold-independent, which distinguishes poor ranking from a poorly
    calibrated threshold. Scores that match to nine decimal places are treated as ties.
    """
    workspace = Workspace(spark, data_dir)
    features = workspace.features.read()
    model_groups = workspace.models.load_groups()
    return union_sequentially(
        evaluation.ranking_metrics(features, models) for models in model_groups
    )


def forest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model version's threshold exactly on the current feature table.

    `new_threshold` flags the fraction of valid rows given by the version's contamination rate.
    `flagged_before` and `flagged_after` show how far the stored threshold had drifted.
    """
    workspace = Workspace(spark, data_dir)
    features = workspace.features.read()
    model_groups = workspace.models.load_groups()
    return union_sequentially(
        evaluation.recalibrate(features, models) for models in model_groups
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current model's threshold, alert volume and metrics at 1% to 20% contamination.

    Contamination only affects the threshold, so rows are scored once and the model is not refitted.
    Alert volume covers all valid rows; classification metrics cover the labelled ones.
    """
    workspace = Workspace(spark, data_dir)
    return evaluation.sweep_contamination(
        workspace.features.read(), workspace.models.load()
    )


def vibration_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the vibration rule at thresholds from 1.0 to 5.0.

    Used to validate the threshold of 3.0. Returns one row per step of 0.1, evaluated on the
    labelled features. A null or NaN vibration does not raise an alert.
    """
    return evaluation.sweep_vibration_limit(Workspace(spark, data_dir).features.read())
