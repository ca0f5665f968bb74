"""Spark ML models that predict shipment delay and temperature anomaly probability."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple, Self

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from axlewatch.models.errors import InsufficientDataError
from axlewatch.operators.codec import filter_valid_event_time
from axlewatch.operators.shipments import DELAY_COLUMN
from axlewatch.runtime import materialize

# Features that are available before a shipment's outcome is known.
INPUT_COLUMNS = (
    "origin",
    "destination",
    "carrier",
    "estimated_delivery_days",
    "risk_factor",
)
TEMPERATURE_ANOMALY = "temperature_anomaly"

# Feature hashing keeps the vector size fixed regardless of input cardinality, even for free text.
NUM_HASH_FEATURES = 1 << 16

# L2 penalties are relative to the total loss, so regularization weakens as the training set grows.
_DELAY_L2_PENALTY = 5.0
_ANOMALY_L2_PENALTY = 8.0


class ShipmentForecaster(NamedTuple):
    """The delay and temperature models, fitted, saved and applied together."""

    delay: PipelineModel
    temperature: PipelineModel

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        return cls(fit_delay_model(history), fit_temperature_model(history))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(*[PipelineModel.load(f"{path}/{name}") for name in cls._fields])

    def save(self, path: str) -> None:
        """Save both models under `path`, failing if either already exists."""
        for name, model in self._asdict().items():
            model.save(f"{path}/{name}")

    def transform(self, events: DataFrame) -> DataFrame:
        """Add `predicted_delay` and `probability` to a batch or stream of events."""
        return with_temperature_risk(
            with_predicted_delay(events, self.delay), self.temperature
        )


def split_by_time(
    events: DataFrame, label_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split labelled events with a valid event time into (before `cutoff`, at or after `cutoff`)."""
    labelled_df = filter_valid_event_time(events.where(col(label_col).isNotNull()))
    before_cutoff = col("event_time") < cutoff
    return labelled_df.where(before_cutoff), labelled_df.where(~before_cutoff)


def fit_delay_model(history: DataFrame) -> PipelineModel:
    """Fit a ridge regression on events with a non-null delay."""
    weighted_df = history.groupBy(*INPUT_COLUMNS).agg(
        avg(DELAY_COLUMN).alias("label"), count(DELAY_COLUMN).alias("weight")
    )
    return _fit_pipeline(
        weighted_df, partial(LinearRegression, solver="l-bfgs"), _DELAY_L2_PENALTY
    )


def fit_temperature_model(history: DataFrame) -> PipelineModel:
    """Fit a logistic regression on events with a non-null temperature anomaly label."""
    label = col(TEMPERATURE_ANOMALY).cast("double").alias("label")
    weighted_df = history.groupBy(*INPUT_COLUMNS, label).agg(count("*").alias("weight"))
    return _fit_pipeline(weighted_df, LogisticRegression, _ANOMALY_L2_PENALTY)


def with_predicted_delay(events: DataFrame, model: PipelineModel) -> DataFrame:
    delay_minutes = col("prediction").alias("predicted_delay")
    return model.transform(events).select(*events.columns, delay_minutes)


def with_temperature_risk(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `probability` of a temperature anomaly."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(events).select(*events.columns, probability)


def _fit_pipeline(
    weighted_df: DataFrame, predictor: Callable[..., Predictor], l2_penalty: float
) -> PipelineModel:
    """Fit with L-BFGS on distinct weighted examples, hashing each input value to a binary feature.

    Values are lowercased and trimmed, and null is its own category. An unseen value does not
    affect the prediction unless its hash collides with a value seen in training.
    """
    labelled_df = materialize(weighted_df.where(col("label").isNotNull()))
    event_count = labelled_df.agg(F.sum("weight")).first()[0]
    if not event_count:
        raise InsufficientDataError(
            "no shipment event has a known outcome to learn from"
        )
    tokens = [
        f"concat_ws('=', '{name}', lower(trim(CAST({name} AS STRING))))"
        for name in INPUT_COLUMNS
    ]
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array({', '.join(tokens)}) AS tokens FROM __THIS__"
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        predictor(
            weightCol="weight", regParam=l2_penalty / event_count, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(labelled_df)
