"""Forecast each vehicle's next-day vibration alert probability from its history.

Readings are first aggregated per vehicle and day, so the number of days bounds each partition.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    date_diff,
    explode,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from axlewatch.functions.clock import utc_date
from axlewatch.functions.measures import NOMINAL_RANGES, is_alert
from axlewatch.operators.windows import window_means
from axlewatch.runtime import materialize

TRAINING_DAYS = 14

_LOOK_BACK_DAYS = (2, 7, 56)
# Weight of the priors, in days. A vehicle without history defaults to these typical values.
_PRIOR_DAYS = 1.0
_PRIOR_VIBRATION = 1.5
_PRIOR_ALERT_RATE = 0.1
# L2 regularization strength relative to the total loss, so its effect shrinks as the fleet grows.
_RIDGE = 10.0


def forecast_alerts(
    readings: DataFrame,
    start_date: date,
    end_date: date,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Return the alert `probability` and outcome per vehicle and day in the inclusive date range.

    A vehicle's forecasts start the day after its first timestamped reading and use only earlier
    days. The logistic model is fitted on the `training_days` before `start_date`. If that period
    has fewer than two classes, all forecasts fall back to its smoothed alert rate.
    """
    examples = materialize(
        _with_history_features(
            _aggregate_daily(readings), start_date - timedelta(training_days), end_date
        )
    )
    is_train = F.col("forecast_date") < start_date
    train_df = examples.where(is_train)
    forecast_df = examples.where(~is_train)
    n_train, n_alerts = train_df.agg(count("*"), count_if("alerted")).first()
    if 0 < n_alerts < n_train:
        estimator = LogisticRegression(regParam=_RIDGE / n_train)
        model = estimator.fit(
            train_df.withColumn("label", F.col("alerted").cast("double"))
        )
        forecast_df = model.transform(forecast_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((n_alerts + _PRIOR_ALERT_RATE) / (n_train + 1))
    return forecast_df.select(
        "vehicle_id", "forecast_date", "alerted", probability.alias("probability")
    )


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    """Aggregate per vehicle and day, dating windows by their last microsecond to avoid leakage."""
    windows = window_means(
        readings.where(isnotnull("vehicle_id")),
        F.min("event_time").alias("earliest"),
        measures=("vibration",),
    )
    day = utc_date(timestamp_micros(unix_micros("window.end") - 1)).alias(
        "forecast_date"
    )
    valid_vibration = when(
        F.col("avg_vib").between(*NOMINAL_RANGES["vibration"]), F.col("avg_vib")
    )
    return windows.groupBy("vehicle_id", day).agg(
        F.max(is_alert()).alias("alerted"),
        count("*").alias("windows"),
        avg(valid_vibration).alias("level"),
        F.max(valid_vibration).alias("peak"),
        utc_date(F.min("earliest")).alias("seen_on"),
    )


def _with_history_features(
    daily_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build `features` for each previously seen vehicle and date, including dates without readings."""
    vehicle_window = Window.partitionBy("vehicle_id")
    ordered_window = vehicle_window.orderBy(unix_date("forecast_date"))
    daily_df = materialize(daily_df.where(F.col("seen_on") <= end_date))
    dates = explode(sequence(lit(start_date), lit(end_date))).alias("forecast_date")
    date_spine = daily_df.select("vehicle_id").distinct().select("vehicle_id", dates)

    # Bound the lookback so a clock reset by years does not make the vehicle look idle since then.
    first_seen = F.min("seen_on").over(
        ordered_window.rangeBetween(-max(_LOOK_BACK_DAYS), -1)
    )

    def build_rolling_features(look_back_days: int) -> list[Column]:
        window = ordered_window.rangeBetween(-look_back_days, -1)

        def smoothed_mean(value: Column | str, prior: float) -> Column:
            total = coalesce(F.sum(value).over(window), lit(0.0))
            return (total + prior * _PRIOR_DAYS) / (
                count(value).over(window) + _PRIOR_DAYS
            )

        history_days = least(
            date_diff("forecast_date", first_seen), lit(look_back_days)
        )
        return [
            log(smoothed_mean(F.col("alerted").cast("int"), _PRIOR_ALERT_RATE)),
            smoothed_mean("level", _PRIOR_VIBRATION),
            smoothed_mean("peak", _PRIOR_VIBRATION),
            smoothed_mean(log("windows"), 0.0),
            log((count("windows").over(window) + 0.5) / (history_days + 1)),
        ]

    features = array(
        *[col for days in _LOOK_BACK_DAYS for col in build_rolling_features(days)]
    )
    return (
        daily_df.join(date_spine, ["vehicle_id", "forecast_date"], "full")
        .withColumn(
            "known", F.col("forecast_date") > F.min("seen_on").over(vehicle_window)
        )
        .withColumn("features", features)
        .where(F.col("forecast_date").between(start_date, end_date) & F.col("known"))
        .select(
            "vehicle_id",
            "forecast_date",
            F.col("alerted").eqNullSafe(True).alias("alerted"),
            array_to_vector(F.col("features")).alias("features"),
        )
    )
