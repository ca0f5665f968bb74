"""Model monitoring on unlabelled traffic: health, version agreement, drift and explanations."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from axlewatch.functions.clock import HOUR, period_start, week_start
from axlewatch.functions.measures import TOLERANCE, VIBRATION_LIMIT, has_finite_inputs
from axlewatch.models.forest import IsolationForestModel, version_scores
from axlewatch.models.registry import ModelRegistry
from axlewatch.operators.daily import DAY_KEY, with_reading_date
from axlewatch.operators.quantiles import (
    stack_as_series,
    exact_quantiles,
    values_at_ranks,
)
from axlewatch.operators.relational import (
    make_struct,
    union_sequentially,
    with_computed_columns,
)
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import MEASURES, record

DRIFT_BINS = 10

_AGREEMENT = record(
    **dict.fromkeys(("old_version", "new_version"), "long"),
    **dict.fromkeys(("both_flag", "only_old", "only_new", "neither"), "long"),
    mean_abs_change="double",
)
_DRIFT = record(week_start="date", measure="string", requests="long", psi="double")
_EXPLANATION = record(
    request_id="long",
    isolation_score="double",
    **{f"score_typical_{measure}": "double" for measure in MEASURES},
    main_measure="string",
)


def hourly_health(predictions: DataFrame) -> DataFrame:
    """Aggregate request volume, rejections, anomaly rate and mean score by hour of arrival."""
    anomaly_count = count_if("anomaly")
    return predictions.groupBy(
        period_start("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("requests"),
        count_if(~col("accepted")).alias("rejected"),
        anomaly_count.alias("anomalies"),
        try_divide(anomaly_count, count_if("accepted")).alias("anomaly_rate"),
        avg("isolation_score").alias("mean_score"),
    )


def daily_model_and_rule_flags(
    readings: DataFrame, model: IsolationForestModel
) -> DataFrame:
    """Count valid readings flagged by the model, vibration rule or both, per vehicle and date."""
    score = col("isolation_score")
    model_flag = col("anomaly")
    rule_flag = score.isNotNull() & (col("vibration") > VIBRATION_LIMIT)
    return (
        model.transform(with_reading_date(readings))
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count(score).alias("scored_readings"),
            count_if(model_flag).alias("model_flags"),
            count_if(rule_flag).alias("rule_flags"),
            count_if(model_flag & rule_flag).alias("both_flags"),
            avg(score).alias("mean_score"),
            F.max(score).alias("max_score"),
        )
    )


def estimate_thresholds(
    df: DataFrame,
    model: IsolationForestModel,
    percents: Sequence[int] = (1, 5, 10),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the score threshold for each contamination percentage in a single scan.

    The relative rank error is at most 1/accuracy.
    """
    scores = df.where(has_finite_inputs(model.getInputCols())).select(
        model.score().alias("score")
    )
    levels = [1 - percent / 100 for percent in percents]
    quantiles_df = scores.agg(
        F.count("*").alias("scored_rows"),
        percentile_approx("score", levels, accuracy).alias("cuts"),
    )
    exploded_percents = posexplode(lit(list(percents))).alias(
        "place", "contamination_percent"
    )
    return quantiles_df.select("*", exploded_percents).select(
        "contamination_percent", "scored_rows", get("cuts", "place").alias("threshold")
    )


def version_agreement(df: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Compare predictions for every pair of versions, loading two version groups at a time."""
    # An all-null row has no score, but ensures an output row per pair even if `df` is empty.
    measures = df.select(*MEASURES)
    measures = measures.union(
        dataframe_from_rows(df.sparkSession, measures.schema.toNullable(), [{}])
    )
    old_flag = col("old.flags")
    new_flag = col("new.flags")

    def compare_versions(old_versions: list[int], new_versions: list[int]) -> DataFrame:
        models = registry.load_all(old_versions)
        if new_versions != old_versions:
            models |= registry.load_all(new_versions)

        def build_prediction(version: int) -> Column:
            score = col(f"v{version}")
            is_anomaly = score > models[version].getThreshold()
            return make_struct(version=version, score=score, flags=is_anomaly)

        return (
            measures.select(*version_scores(models))
            .withColumn("old", explode(array(*map(build_prediction, old_versions))))
            .withColumn("new", explode(array(*map(build_prediction, new_versions))))
            .where("old.version < new.version")
            .groupBy(
                expr("old.version AS old_version"), expr("new.version AS new_version")
            )
            .agg(
                count_if(old_flag & new_flag).alias("both_flag"),
                count_if(old_flag & ~new_flag).alias("only_old"),
                count_if(~old_flag & new_flag).alias("only_new"),
                count_if(~old_flag & ~new_flag).alias("neither"),
                avg(F.abs(col("new.score") - col("old.score"))).alias(
                    "mean_abs_change"
                ),
            )
        )

    group_pairs = list(combinations_with_replacement(registry.groups(), 2))
    if not group_pairs:
        return dataframe_from_rows(df.sparkSession, _AGREEMENT)
    return union_sequentially(compare_versions(*pair) for pair in group_pairs).to(
        _AGREEMENT
    )


def weekly_drift(training_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each served measure's weekly population stability index over training deciles."""
    valid_df = training_df.where(has_finite_inputs())
    deciles = values_at_ranks(
        stack_as_series(valid_df, MEASURES),
        lambda _, count: [(k * count - 1) // DRIFT_BINS for k in range(1, DRIFT_BINS)],
    )
    if not deciles:
        return dataframe_from_rows(training_df.sparkSession, _DRIFT)

    def assign_bin(series: int, measure: str) -> Column:
        edges_below = [
            f"CAST({measure} > {edge!r}D AS INT)" for edge in deciles[series].values
        ]
        return make_struct(measure=measure, bin=expr(" + ".join(edges_below)))

    bins = inline(array(*[assign_bin(*item) for item in enumerate(MEASURES)]))
    # Additive smoothing: add 0.5 to every bin count so that empty bins have a finite logarithm.
    smoothed_total = F.count("*") + DRIFT_BINS / 2
    proportions = array(
        *[(count_if(col("bin") == n) + 0.5) / smoothed_total for n in range(DRIFT_BINS)]
    )
    expected = (
        valid_df.select(bins).groupBy("measure").agg(proportions.alias("trained"))
    )
    actual = (
        requests.select(week_start("received_at").alias("week_start"), bins)
        .groupBy("week_start", "measure")
        .agg(F.count("*").alias("requests"), proportions.alias("served"))
    )
    psi_terms = zip_with("served", "trained", lambda p, q: (p - q) * log(p / q))
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    # The broadcast side has one row per measure.
    return (
        actual.join(broadcast(expected), "measure")
        .withColumn("psi", psi)
        .select(_DRIFT.names)
    )


def explain_anomalies(
    requests: DataFrame, training_df: DataFrame, model: IsolationForestModel
) -> DataFrame:
    """Attribute each anomalous request to a single measure.

    Selects the measure that lowers the score most when replaced with its training median.
    """
    levels = dict.fromkeys(range(len(MEASURES)), [Fraction(1, 2)])
    medians = exact_quantiles(
        stack_as_series(training_df.where(has_finite_inputs()), MEASURES), levels
    )
    if not medians:
        return dataframe_from_rows(requests.sparkSession, _EXPLANATION)

    counterfactual_scores = {}
    for series, replaced_measure in enumerate(MEASURES):
        median = lit(medians[series].values[0])
        input_cols = [
            median if measure == replaced_measure else measure for measure in MEASURES
        ]
        counterfactual_scores[f"score_typical_{replaced_measure}"] = model.score(
            *input_cols
        )
    min_score = least(*counterfactual_scores)
    candidates = [
        when(col(name) - min_score <= TOLERANCE, measure)
        for name, measure in zip(counterfactual_scores, MEASURES)
    ]
    return (
        with_computed_columns(requests, isolation_score=model.score())
        .where(col("isolation_score") > model.getThreshold())
        .withColumns(counterfactual_scores)
        .withColumn("main_measure", coalesce(*candidates))
        .select(_EXPLANATION.names)
    )
