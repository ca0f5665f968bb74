"""The live job: archive every sensor reading and store each vehicle's scored windows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from axlewatch.operators.codec import decode, decode_measures, filter_valid_event_time
from axlewatch.operators.windows import (
    LATENESS_SECONDS,
    ScoringRule,
    scored_windows,
    vibration_rule,
)
from axlewatch.schemas import READING
from axlewatch.sources.documents import DocumentStore
from axlewatch.sources.lake import RawLake
from axlewatch.sources.topics import LATEST, Topic
from axlewatch.streaming.control import Consumer, foreach_batch_writer

ARCHIVE_TRIGGER_INTERVAL = "30 seconds"
SCORE_TRIGGER_INTERVAL = "10 seconds"


class LiveJob(NamedTuple):
    """The job's two running queries. Pass them to `await_all` so that a failure stops both."""

    archive: StreamingQuery
    scoring: StreamingQuery


def with_watermark(readings: DataFrame) -> DataFrame:
    """Filter to readings with a valid event time and apply a `LATENESS_SECONDS` watermark.

    The watermark is global, so one vehicle's clock running far ahead makes all other readings late.
    """
    return filter_valid_event_time(readings).withWatermark(
        "event_time", f"{LATENESS_SECONDS} seconds"
    )


def archive_readings(consumer: Consumer, lake: RawLake) -> StreamingQuery:
    """Append every message's `READING` fields to the lake, including late and malformed ones."""
    readings = decode(consumer.messages(), READING).select(READING.names)
    return consumer.start(foreach_batch_writer(readings, lake.write_batch))


def score_windows(
    consumer: Consumer,
    document_store: DocumentStore,
    rule: ScoringRule = vibration_rule,
) -> StreamingQuery:
    """Score and store every window, anomalous or not, once the watermark has closed it."""
    windows = scored_windows(with_watermark(decode_measures(consumer.messages())), rule)
    return consumer.start(foreach_batch_writer(windows, document_store.write_batch))


def start_live_job(
    topic: Topic,
    lake: RawLake,
    document_store: DocumentStore,
    checkpoint: str,
    starting: str = LATEST,
    archive_every: str | None = ARCHIVE_TRIGGER_INTERVAL,
    score_every: str | None = SCORE_TRIGGER_INTERVAL,
    rule: ScoringRule = vibration_rule,
) -> LiveJob:
    """Start the archive and scoring queries with separate checkpoints for independent recovery."""
    archive_consumer = Consumer(topic, f"{checkpoint}/archive", starting, archive_every)
    scoring_consumer = Consumer(topic, f"{checkpoint}/scoring", starting, score_every)
    archive_query = archive_readings(archive_consumer, lake)
    try:
        return LiveJob(
            archive_query, score_windows(scoring_consumer, document_store, rule)
        )
    except BaseException:
        archive_query.stop()
        raise
