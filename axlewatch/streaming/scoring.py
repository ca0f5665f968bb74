"""Streaming jobs that score readings, windows and requests with stored isolation forests."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.models.forest import IsolationForestModel, score_by_model
from axlewatch.models.registry import ModelRegistry, Models
from axlewatch.operators.codec import decode_measures, with_event_time
from axlewatch.operators.relational import lookup, union_sequentially
from axlewatch.operators.validation import valid_requests
from axlewatch.operators.windows import window_means, with_window_bounds
from axlewatch.schemas import (
    MEANS,
    MESSAGE,
    MESSAGE_KEY,
    SCORED_WINDOW,
    fields_of,
    record,
)
from axlewatch.sources.segments import SegmentedTable
from axlewatch.sources.tables import SourceBatchId, FileTable
from axlewatch.streaming.control import Consumer, foreach_batch_writer, start_query
from axlewatch.streaming.live import with_watermark

READING_PREDICTION = record(
    **fields_of(MESSAGE, *MESSAGE_KEY),
    vehicle_id="string",
    event_time="timestamp",
    isolation_score="double",
    anomaly="boolean",
)
VERSIONED_PREDICTION = record(**fields_of(READING_PREDICTION), model_version="long")
WINDOW_PREDICTION = record(
    **fields_of(SCORED_WINDOW, "vehicle_id", "window_start", "window_end", *MEANS),
    isolation_score="double",
    threshold="double",
    anomaly="boolean",
)
VERSIONED_WINDOW_PREDICTION = record(
    **fields_of(WINDOW_PREDICTION), model_version="long"
)
REQUEST_PREDICTION = record(
    request_id="long", model_version="long", isolation_score="double", anomaly="boolean"
)


def score_readings(
    consumer: Consumer, model: IsolationForestModel, output: FileTable
) -> StreamingQuery:
    """Append a `READING_PREDICTION` per message. The query is stateless and does not shuffle."""
    readings = with_event_time(decode_measures(consumer.messages()))
    return consumer.start(output.stream_writer(model.transform(readings)))


def score_with_promoted(
    consumer: Consumer, registry: ModelRegistry, output: SegmentedTable
) -> StreamingQuery:
    """Append a `VERSIONED_PREDICTION` per message, using the serving model at processing time."""
    readings = with_event_time(decode_measures(consumer.messages())).drop("payload")
    return consumer.start(
        foreach_batch_writer(readings, _make_batch_scorer(registry, output))
    )


def serve_with_promoted(
    requests: DataFrame,
    registry: ModelRegistry,
    output: SegmentedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a `REQUEST_PREDICTION` per valid request, using the current serving model."""
    writer = foreach_batch_writer(
        valid_requests(requests), _make_batch_scorer(registry, output)
    )
    return start_query(requests.sparkSession, writer, checkpoint, every)


def score_window_means(
    consumer: Consumer, model: IsolationForestModel, output: FileTable
) -> StreamingQuery:
    """Append a `WINDOW_PREDICTION` per closed window with finite means.

    `model` must be trained on window means.
    """
    return consumer.start(
        output.stream_writer(_with_predictions(model, _usable_windows(consumer)))
    )


def score_windows_with_promoted(
    consumer: Consumer, registry: ModelRegistry, output: SegmentedTable
) -> StreamingQuery:
    """Append a `VERSIONED_WINDOW_PREDICTION` per closed window with finite means.

    Each window is scored by the model that is serving when it closes. The state holds only means,
    so open windows lose no readings when a new model is promoted.
    """
    writer = foreach_batch_writer(
        _usable_windows(consumer), _make_batch_scorer(registry, output)
    )
    return consumer.start(writer)


def serve_requests(
    requests: DataFrame,
    registry: ModelRegistry,
    output: FileTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a `REQUEST_PREDICTION` per valid request, using the version active at `received_at`.

    The registry is checked for every micro-batch, so new versions take effect without a restart.
    Only the versions that a batch may need are loaded, one group at a time if there are many.
    """
    get_groups = lru_cache(1)(registry.groups)
    load_group = lru_cache(1)(registry.load_all)
    version = col("model_version")

    def predict(df: DataFrame, models: Models) -> DataFrame:
        threshold = lookup(
            {v: model.getThreshold() for v, model in models.items()}, "model_version"
        )
        scored = df.withColumn("isolation_score", score_by_model(models, version))
        return scored.withColumn("anomaly", col("isolation_score") > threshold)

    def score_batch(batch: DataFrame, batch_id: SourceBatchId) -> None:
        timeline = _get_version_timeline(registry, batch)
        version_cases = [
            when(_received_at_micros() >= timeline[v], v) for v in reversed(timeline)
        ]
        active_version = coalesce(*version_cases, lit(None)).cast("long")
        versioned = valid_requests(batch).withColumn("model_version", active_version)
        *older, latest = get_groups(tuple(timeline)) or [[]]
        use_latest = version.isNull() | version.isin(latest)
        predictions = predict(versioned.where(use_latest), load_group(tuple(latest)))
        if older:
            parts = (
                predict(versioned.where(version.isin(g)), registry.load_all(g))
                for g in older
            )
            predictions = predictions.union(union_sequentially(parts))
        output.write_batch(predictions, batch_id)

    return start_query(
        requests.sparkSession,
        foreach_batch_writer(requests, score_batch),
        checkpoint,
        every,
    )


def _usable_windows(consumer: Consumer) -> DataFrame:
    windows = with_window_bounds(
        window_means(with_watermark(decode_measures(consumer.messages())))
    )
    return windows.where(has_finite_inputs(MEANS))


def _with_predictions(model: IsolationForestModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("threshold", lit(model.getThreshold()))


def _received_at_micros() -> Column:
    return unix_micros("received_at")


def _get_version_timeline(
    registry: ModelRegistry, requests: DataFrame
) -> dict[int, int]:
    """Map each version that may apply to these requests to its start time, in version order."""
    min_ts, max_ts = requests.agg(
        F.min(_received_at_micros()), F.max(_received_at_micros())
    ).first()
    active_from = greatest(unix_micros("registered_at"), lit(min_ts)).alias("since")
    starts = (
        registry.versions()
        .groupBy(active_from)
        .agg(F.max("model_version").alias("version"))
    )
    candidates = starts.where(col("since") <= lit(max_ts))
    return dict(sorted(candidates.select("version", "since").collect()))


def _make_batch_scorer(
    registry: ModelRegistry, output: SegmentedTable
) -> Callable[[DataFrame, SourceBatchId], None]:
    """Return a callback that scores each micro-batch with the registry's current serving model.

    A replayed batch keeps its original predictions.
    """
    load_model = lru_cache(1)(registry.load)

    def score_batch(batch: DataFrame, batch_id: SourceBatchId) -> None:
        version = registry.serving_version()
        predictions = _with_predictions(load_model(version), batch).withColumn(
            "model_version", lit(version)
        )
        output.write_batch(predictions, batch_id)

    return score_batch
