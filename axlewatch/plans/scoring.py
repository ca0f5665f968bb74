"""Batch scoring of features, requests and the lake with the registered models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, inline, lit

from axlewatch.jobs import serving
from axlewatch.models import monitoring
from axlewatch.models.forest import version_scores
from axlewatch.models.registry import Models
from axlewatch.operators.relational import make_struct, union_sequentially, summary_rows
from axlewatch.operators.validation import valid_requests, validate_requests
from axlewatch.plans.workspace import Workspace


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's score, prediction (-1 or 1) and label (1 or 0) per feature row.

    A prediction of -1 and a label of 1 both indicate an anomaly. Both are null for invalid rows.
    The inspector's ground-truth label, `is_anomaly`, is included for comparison.
    """
    workspace = Workspace(spark, data_dir)
    predictions = workspace.models.load().transform(workspace.features.read())
    label = col("anomaly").cast("int").alias("predicted_label")
    return predictions.select(
        "id", "isolation_score", "prediction", label, "is_anomaly"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction service's response to each request.

    A request is `accepted` if its body has three finite measures. Accepted requests get an
    `anomaly` flag and the equivalent `score` of -1.0 or 1.0; otherwise both are null.
    """
    workspace = Workspace(spark, data_dir)
    return serving.answer_requests(workspace.requests.read(), workspace.models)


def request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split requests into accepted and rejected tables and return all validation errors.

    Each row has a request id, a field and a reason: `missing`, `not_number` or `not_integer`. A
    body that is not a JSON object produces a single `malformed` error.
    """
    workspace = Workspace(spark, data_dir)
    accepted_table = workspace.new_table("accepted", serving.ACCEPTED_REQUEST)
    rejected_table = workspace.new_table("rejected", serving.REJECTED_REQUEST)
    serving.split_requests(workspace.requests.read(), accepted_table, rejected_table)
    return rejected_table.read().select("request_id", inline("faults"))


def prediction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prediction service's hourly volume, rejections, anomaly rate and mean score.

    A spike in rejections suggests a client problem; a spike in the anomaly rate suggests a fleet or
    model problem. The anomaly rate and mean score cover accepted requests only.
    """
    workspace = Workspace(spark, data_dir)
    predictions = workspace.models.load().transform(
        validate_requests(workspace.requests.read())
    )
    return monitoring.hourly_health(predictions)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all models to a new registry, reload them and summarize their scores.

    Returns one row per version with its size, threshold and results on the valid requests. These
    must match the original model's if the save/load round trip is lossless.
    """
    workspace = Workspace(spark, data_dir)
    model_groups = workspace.models.copy_to(workspace.new_registry()).load_groups()
    requests = valid_requests(workspace.requests.read())
    return union_sequentially(
        _summarize_model_scores(requests, models) for models in model_groups
    )


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions on logged requests between each pair of model versions.

    Review this before a promotion. Returns one row per pair, with the mean score difference and the
    number of valid requests flagged by both versions, only one or neither.
    """
    workspace = Workspace(spark, data_dir)
    requests = valid_requests(workspace.requests.read())
    return monitoring.version_agreement(requests, workspace.models)


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the measure that contributes most to each flagged request's anomaly score.

    Each request is rescored three times, each time with one measure replaced by its median in the
    feature table. `main_measure` is the one whose replacement lowers the score most.
    """
    workspace = Workspace(spark, data_dir)
    requests = valid_requests(workspace.requests.read())
    return monitoring.explain_anomalies(
        requests, workspace.features.read(), workspace.models.load()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's weekly drift between the requests and the training table.

    `psi` is the population stability index over the training deciles. By the usual rule of thumb, a
    value above 0.25 calls for retraining.
    """
    workspace = Workspace(spark, data_dir)
    return monitoring.weekly_drift(
        workspace.features.read(), valid_requests(workspace.requests.read())
    )


def lake_model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the whole lake with the current model and compare it with the vibration rule.

    Returns one row per vehicle and date, with the mean and maximum score of the valid readings and
    the number flagged by the model, by the rule and by both.
    """
    workspace = Workspace(spark, data_dir)
    return monitoring.daily_model_and_rule_flags(
        workspace.lake.read(), workspace.models.load()
    )


def forest_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds that would flag 1%, 5% and 10% of the lake.

    A quantile sketch needs a single scan and, unlike an exact quantile, does not store the scores.
    """
    workspace = Workspace(spark, data_dir)
    return monitoring.estimate_thresholds(
        workspace.lake.read(), workspace.models.load()
    )


def _summarize_model_scores(requests: DataFrame, models: Models) -> DataFrame:
    scores = requests.select(*version_scores(models))
    summaries = [
        make_struct(
            model_version=lit(version).cast("long"),
            trees=lit(len(model.trees)).cast("long"),
            nodes=lit(model.node_count).cast("long"),
            sample_size=model.getSampleSize(),
            threshold=model.getThreshold(),
            mean_score=avg(f"v{version}"),
            flagged_requests=count_if(col(f"v{version}") > model.getThreshold()),
        )
        for version, model in models.items()
    ]
    return summary_rows(scores, summaries)
