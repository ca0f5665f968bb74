"""Publish a streaming DataFrame to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from axlewatch.operators.codec import encode
from axlewatch.sources.topics import Topic
from axlewatch.streaming.control import foreach_batch_writer, start_query


def publish_stream(
    df: DataFrame,
    schema: StructType,
    topic: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Serialize each row using `schema` and publish it with at-least-once delivery.

    Publishing cannot be rolled back, so a batch that is replayed after a crash is sent again.
    """
    writer = foreach_batch_writer(
        encode(df, schema), lambda payloads, _: topic.publish(payloads)
    )
    return start_query(df.sparkSession, writer, checkpoint, interval)
