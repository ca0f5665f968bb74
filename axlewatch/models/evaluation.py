"""Evaluate models and rules against the inspectors' labels."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.functions.metrics import (
    LABEL,
    confusion_counts,
    is_labelled,
    classification_metrics,
    safe_divide,
)
from axlewatch.models.forest import (
    IsolationForest,
    IsolationForestModel,
    score_by_model,
    version_scores,
)
from axlewatch.operators.quantiles import (
    stack_as_series,
    exact_quantiles,
    upper_quantile_level,
)
from axlewatch.operators.relational import (
    make_struct,
    lookup,
    union_sequentially,
    summary_rows,
)
from axlewatch.operators.running import with_running_aggregates
from axlewatch.runtime import materialize

Models = Mapping[int, IsolationForestModel]

QUALITY_METRICS = ("precision", "recall", "f1")


def _filter_evaluable_rows(df: DataFrame, models: Models) -> DataFrame:
    input_cols = sorted(
        {name for model in models.values() for name in model.getInputCols()}
    )
    return df.where(is_labelled() & has_finite_inputs(input_cols))


def run_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with a model's scored and flagged row counts and classification metrics."""
    anomaly = col("anomaly")
    counts = predictions.agg(
        count(anomaly).alias("scored_rows"),
        count_if(anomaly).alias("flagged_rows"),
        *confusion_counts(anomaly),
    )
    positives = col("true_positives") + col("false_negatives")
    return counts.withColumns({"positives": positives, **classification_metrics()})


def class_report(predictions: DataFrame) -> DataFrame:
    """Report per-class metrics, macro and weighted averages, and accuracy for `anomaly`."""
    normal = classification_metrics(
        "true_negatives", "false_negatives", "false_positives"
    )
    anomalous = classification_metrics()
    n_normal = col("true_negatives") + col("false_positives")
    n_anomalous = col("true_positives") + col("false_negatives")
    total = n_normal + n_anomalous
    macro = {name: (normal[name] + anomalous[name]) / 2 for name in QUALITY_METRICS}
    weighted = {
        name: safe_divide(
            normal[name] * n_normal + anomalous[name] * n_anomalous, total
        )
        for name in QUALITY_METRICS
    }
    report = array(
        make_struct(report_row="0", **normal, support=n_normal),
        make_struct(report_row="1", **anomalous, support=n_anomalous),
        make_struct(report_row="macro avg", **macro, support=total),
        make_struct(report_row="weighted avg", **weighted, support=total),
    )
    accuracy = safe_divide(col("true_positives") + col("true_negatives"), total)
    counts = predictions.agg(*confusion_counts(col("anomaly")))
    return counts.select(inline(report), accuracy.alias("accuracy"))


def evaluate_models(df: DataFrame, models: Models) -> DataFrame:
    """Compute each version's confusion counts and positive-class metrics on valid labelled rows."""
    predictions = _filter_evaluable_rows(df, models).withColumns(
        {
            f"v{version}": model.score() > model.getThreshold()
            for version, model in models.items()
        }
    )
    counts = [
        make_struct(
            *confusion_counts(col(f"v{version}")),
            model_version=lit(version).cast("long"),
        )
        for version in models
    ]
    return summary_rows(predictions, counts).withColumns(classification_metrics())


def rank_models(df: DataFrame, model_groups: Iterable[Models]) -> DataFrame:
    """Return each version's positive-class metrics and `model_rank` by F1, newest first on ties."""
    entry = struct("f1", "model_version", "precision", "recall")
    return (
        union_sequentially(evaluate_models(df, models) for models in model_groups)
        .agg(sort_array(collect_list(entry), asc=False).alias("ranking"))
        .select(posexplode("ranking"))
        .select("col.*", (col("pos") + 1).alias("model_rank"))
        .select("model_version", *QUALITY_METRICS, "model_rank")
    )


def recalibrate(df: DataFrame, models: Models) -> DataFrame:
    """Compute each version's exact contamination threshold and flagged counts before and after."""
    scored_df = materialize(df.select(*version_scores(models)))
    scores = stack_as_series(scored_df, scored_df.columns).where(
        col("value").isNotNull()
    )
    levels = {
        i: [upper_quantile_level(model.getContamination())]
        for i, model in enumerate(models.values())
    }
    quantiles = exact_quantiles(scores, levels)

    def summarize_version(series: int, version: int) -> Column:
        score = when(col("series") == series, col("value"))
        threshold = lit(
            quantiles[series].values[0] if series in quantiles else None
        ).cast("double")
        return make_struct(
            model_version=lit(version).cast("long"),
            scored_rows=count(score),
            new_threshold=threshold,
            flagged_before=count_if(score > models[version].getThreshold()),
            flagged_after=count_if(score > threshold),
        )

    return summary_rows(
        scores, [summarize_version(*pair) for pair in enumerate(models)]
    )


def ranking_metrics(df: DataFrame, models: Models, decimals: int = 9) -> DataFrame:
    """Compute exact ROC AUC and average precision per version from counts per distinct score."""
    scores = [
        make_struct(model_version=lit(version).cast("long"), score=model.score())
        for version, model in models.items()
    ]
    score_counts = (
        _filter_evaluable_rows(df, models)
        .select(LABEL, inline(array(*scores)))
        .groupBy("model_version", rint(col("score") * 10**decimals).alias("score"))
        .agg(
            count_if(col(LABEL) == 1).alias("positives"),
            count_if(col(LABEL) == 0).alias("negatives"),
        )
    )
    running_counts = with_running_aggregates(
        score_counts, ["model_version"], ["score"], sums=["positives", "negatives"]
    )
    true_positives = col("positives_total") - col("positives_before")
    false_positives = col("negatives_total") - col("negatives_before")
    negatives_below = col("negatives_before") + col("negatives") / 2
    contributions = running_counts.withColumns(
        {
            "outranked": col("positives")
            * try_divide(negatives_below, "negatives_total"),
            "precision": col("positives")
            * (true_positives / (true_positives + false_positives)),
        }
    )

    def summarize_version(version: int) -> Column:
        def sum_column(name: str) -> Column:
            return F.sum(when(col("model_version") == version, col(name)))

        return make_struct(
            model_version=lit(version).cast("long"),
            positives=coalesce(sum_column("positives"), lit(0)),
            negatives=coalesce(sum_column("negatives"), lit(0)),
            roc_auc=try_divide(sum_column("outranked"), sum_column("positives")),
            average_precision=try_divide(
                sum_column("precision"), sum_column("positives")
            ),
        )

    return summary_rows(
        contributions, [summarize_version(version) for version in models]
    )


def sweep_thresholds(
    df: DataFrame, score_col: str, thresholds: Mapping[int, float | None]
) -> DataFrame:
    """Compute counts and metrics per `setting`, flagging scores strictly above its threshold.

    One scan buckets rows by how many thresholds they exceed; all settings reuse the bucket counts.
    """
    sorted_thresholds = sorted({t for t in thresholds.values() if t is not None})
    branches = " ".join(
        f"WHEN {score_col} <= {t!r}D THEN {n}" for n, t in enumerate(sorted_thresholds)
    )
    is_unscored = f"{score_col} IS NULL OR isnan({score_col})"
    bucket_expr = (
        f"CASE WHEN {is_unscored} THEN 0 {branches} ELSE {len(sorted_thresholds)} END"
    )
    bucket_counts = df.groupBy(expr(bucket_expr).alias("passed")).agg(
        count("*").alias("all_rows"),
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    )
    settings = [
        make_struct(
            setting=setting,
            threshold=lit(threshold).cast("double"),
            needed=(
                len(sorted_thresholds) + 1
                if threshold is None
                else sorted_thresholds.index(threshold) + 1
            ),
        )
        for setting, threshold in thresholds.items()
    ]

    def sum_buckets(field: str, min_bucket: Column | int) -> Column:
        flagged = F.filter("bands", lambda bucket: bucket["passed"] >= min_bucket)
        return aggregate(
            flagged, lit(0).cast("long"), lambda acc, bucket: acc + bucket[field]
        )

    min_bucket = col("needed")
    return (
        bucket_counts.agg(collect_list(struct("*")).alias("bands"))
        .select("bands", inline(array(*settings)))
        .select(
            "setting",
            "threshold",
            sum_buckets("all_rows", min_bucket).alias("flagged_rows"),
            sum_buckets("positives", min_bucket).alias("true_positives"),
            sum_buckets("negatives", min_bucket).alias("false_positives"),
            (sum_buckets("positives", 0) - sum_buckets("positives", min_bucket)).alias(
                "false_negatives"
            ),
        )
        .withColumns(classification_metrics())
    )


def sweep_contamination(
    df: DataFrame, model: IsolationForestModel, percents: Sequence[int] = range(1, 21)
) -> DataFrame:
    """Compute the exact threshold, alert volume and metrics for each contamination level."""
    valid_df = df.where(has_finite_inputs(model.getInputCols()))
    scores = materialize(valid_df.select(LABEL, model.score().alias("score")))
    levels = [1 - Fraction(percent, 100) for percent in percents]
    quantiles = exact_quantiles(stack_as_series(scores, ["score"]), {0: levels})
    thresholds = (
        dict(zip(percents, quantiles[0].values))
        if quantiles
        else dict.fromkeys(percents)
    )
    return sweep_thresholds(scores, "score", thresholds).select(
        col("setting").alias("contamination_percent"),
        "threshold",
        "flagged_rows",
        *QUALITY_METRICS,
    )


def sweep_vibration_limit(
    df: DataFrame, limit_tenths: Sequence[int] = range(10, 51)
) -> DataFrame:
    """Evaluate the fixed vibration rule at each limit, given in tenths."""
    limits = {limit: limit / 10 for limit in limit_tenths}
    return (
        sweep_thresholds(df.where(is_labelled()), "vibration", limits)
        .withColumnRenamed("setting", "limit_tenths")
        .drop("threshold", "flagged_rows")
    )


def cross_validate(
    df: DataFrame, forest: IsolationForest | None = None, n_folds: int = 5
) -> DataFrame:
    """Split into folds by `id` and evaluate each with a forest fitted only on the other folds."""
    forest = forest or IsolationForest(idCols=["id"])
    valid_df = df.where(has_finite_inputs(forest.getInputCols()))
    folds_df = valid_df.withColumn("fold", pmod("id", lit(n_folds)).cast("int"))
    other_folds = explode(array_except(lit(list(range(n_folds))), array("fold")))
    models = forest.fit_each(folds_df, other_folds)

    thresholds = {fold: model.getThreshold() for fold, model in models.items()}
    scored_df = folds_df.withColumns(
        {
            "threshold": lookup(thresholds, "fold").cast("double"),
            "score": score_by_model(models, col("fold")),
        }
    )
    fold_counts = scored_df.groupBy("fold", "threshold").agg(
        count("*").alias("fold_rows"),
        count_if(is_labelled()).alias("test_rows"),
        *confusion_counts(col("score") > col("threshold")),
    )
    fold_structs = collect_list(struct("*")).alias("folds")
    return (
        fold_counts.agg(F.sum("fold_rows").alias("all_rows"), fold_structs)
        .select("all_rows", inline("folds"))
        .where(col("threshold").isNotNull())
        .withColumns(classification_metrics())
        .select(
            "fold",
            (col("all_rows") - col("fold_rows")).alias("training_rows"),
            "test_rows",
            (col("true_positives") + col("false_negatives")).alias("positives"),
            "threshold",
            "true_positives",
            "false_positives",
            *QUALITY_METRICS,
        )
    )
