"""CLI commands that run a stream until stopped or, with --once, process available data and exit."""

from contextlib import nullcontext

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from axlewatch.cli.choices import (
    PROMOTED_MODEL_SCORERS,
    SCORERS,
    WATCH_JOBS,
    MESSAGE_SCHEMAS,
)
from axlewatch.models.registry import ModelRegistry
from axlewatch.models.shipments import ShipmentForecaster
from axlewatch.sources.documents import DocumentStore
from axlewatch.sources.lake import RawLake
from axlewatch.sources.segments import SegmentedTable
from axlewatch.sources.tables import FileTable
from axlewatch.sources.topics import LATEST, Topic
from axlewatch.streaming import scoring, shipments
from axlewatch.streaming.control import Consumer, await_all
from axlewatch.streaming.live import (
    ARCHIVE_TRIGGER_INTERVAL,
    SCORE_TRIGGER_INTERVAL,
    start_live_job,
)
from axlewatch.streaming.monitor import ProgressLog
from axlewatch.streaming.publish import publish_stream


def live(
    topic: Topic,
    lake: RawLake,
    documents: DocumentStore,
    checkpoint: str,
    starting: str = LATEST,
    archive_every: str = ARCHIVE_TRIGGER_INTERVAL,
    score_every: str = SCORE_TRIGGER_INTERVAL,
    once: bool = False,
    progress: ProgressLog | None = None,
) -> None:
    """Archive the sensor topic to the lake and write scored windows to the document store."""
    triggers = (None, None) if once else (archive_every, score_every)
    job = start_live_job(topic, lake, documents, checkpoint, starting, *triggers)
    _await_queries(job._asdict(), progress)


def watch(
    spark: SparkSession,
    watcher: str,
    topic: Topic,
    output: str,
    checkpoint: str,
    starting: str = LATEST,
    every: str = SCORE_TRIGGER_INTERVAL,
    once: bool = False,
    progress: ProgressLog | None = None,
) -> None:
    """Incrementally update a table of alerts, aggregates or cleaned events from a topic."""
    start_query, sink_factory = WATCH_JOBS[watcher]
    consumer = Consumer(topic, checkpoint, starting, None if once else every)
    _await_queries(
        {watcher: start_query(consumer, sink_factory(spark, output))}, progress
    )


def judge(
    spark: SparkSession,
    subject: str,
    topic: Topic,
    registry: ModelRegistry,
    output: str,
    checkpoint: str,
    version: int | None = None,
    follow: bool = False,
    starting: str = LATEST,
    every: str = SCORE_TRIGGER_INTERVAL,
    once: bool = False,
    progress: ProgressLog | None = None,
) -> None:
    """Score the sensor topic's readings, windows or vibration alerts with a registered model."""
    consumer = Consumer(topic, checkpoint, starting, None if once else every)
    if not follow:
        start_query, schema = SCORERS[subject]
        query = start_query(
            consumer, registry.serving_model(version), FileTable(spark, output, schema)
        )
    elif subject in PROMOTED_MODEL_SCORERS and version is None:
        start_query, schema = PROMOTED_MODEL_SCORERS[subject]
        query = start_query(consumer, registry, SegmentedTable(spark, output, schema))
    else:
        raise ValueError(
            "--follow goes with --subject readings or windows, and without --version"
        )
    _await_queries({f"judge-{subject}": query}, progress)


def forecast(
    topic: Topic,
    models: str,
    output: str,
    checkpoint: str,
    starting: str = LATEST,
    every: str = SCORE_TRIGGER_INTERVAL,
    once: bool = False,
    progress: ProgressLog | None = None,
) -> None:
    """Predict the delay and temperature risk of each event on the shipment topic."""
    consumer = Consumer(topic, checkpoint, starting, None if once else every)
    sink = FileTable(topic.spark, output, shipments.FORECAST)
    query = shipments.forecast_shipments(
        consumer, ShipmentForecaster.load(models), sink
    )
    _await_queries({"forecast": query}, progress)


def serve(
    inbox: FileTable,
    registry: ModelRegistry,
    output: str,
    checkpoint: str,
    every: str = SCORE_TRIGGER_INTERVAL,
    once: bool = False,
    follow: bool = False,
) -> None:
    """Score prediction requests as they arrive.

    Each request uses the highest model version registered at the time it was received or, with
    --follow, the promoted version, as in `score`.
    """
    start_query = scoring.serve_with_promoted if follow else scoring.serve_requests
    table_cls = SegmentedTable if follow else FileTable
    sink = table_cls(inbox.spark, output, scoring.REQUEST_PREDICTION)
    await_all(
        start_query(
            inbox.read_stream(), registry, sink, checkpoint, None if once else every
        )
    )


def feed(
    folder: str,
    topic: Topic,
    checkpoint: str,
    kind: str = "readings",
    every: str = SCORE_TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Publish readings or shipment events to a topic as their files arrive."""
    schema = MESSAGE_SCHEMAS[kind]
    stream_df = FileTable(topic.spark, folder, schema).read_stream()
    await_all(
        publish_stream(stream_df, schema, topic, checkpoint, None if once else every)
    )


def _await_queries(
    queries: dict[str, StreamingQuery], progress: ProgressLog | None
) -> None:
    with progress.following(queries) if progress else nullcontext():
        await_all(
            *queries.values(), heartbeat=progress and (lambda: progress.record(queries))
        )


COMMANDS = (live, watch, judge, forecast, serve, feed)
