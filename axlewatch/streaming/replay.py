"""Replay a captured topic through a streaming job for backfills or recovery testing."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from axlewatch.sources.documents import DocumentStore
from axlewatch.sources.tables import SourceBatchId
from axlewatch.sources.topics import EARLIEST, FileTopic, Topic
from axlewatch.streaming.control import Consumer, await_all

StreamJob = Callable[[Consumer], StreamingQuery]


def split_by_arrival_time(
    messages: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split messages into arrival-time ranges at `cutoffs`, which must be in ascending order."""
    for cutoff in cutoffs:
        yield messages.where(col("broker_time") < cutoff)
        messages = messages.where(col("broker_time") >= cutoff)
    yield messages


def replay(
    source: Topic, work_dir: str, job: StreamJob, cutoffs: Sequence[datetime] = ()
) -> None:
    """Run `job` over the entire source topic, restarting from its checkpoint at each cutoff.

    Each run processes its messages as one batch. Without cutoffs, the source is read directly.
    Otherwise, it is copied to a new topic in `work_dir` one arrival-time range at a time.
    """
    checkpoint = f"{work_dir}/checkpoint"
    if not cutoffs:
        await_all(job(Consumer(source, checkpoint, EARLIEST)))
        return
    replay_topic = FileTopic(source.spark, f"{work_dir}/topic")
    for batch in split_by_arrival_time(source.read(), cutoffs):
        replay_topic.append(batch)
        await_all(job(Consumer(replay_topic, checkpoint, EARLIEST)))


class FailOnceDocumentStore:
    """A document store that fails once, right after writing its first documents.

    This is the worst case: the batch is written but not checkpointed, so it will be replayed.
    """

    def __init__(self, store: DocumentStore):
        self.store = store
        self.crashed = False

    def write_batch(self, windows: DataFrame, batch_id: SourceBatchId) -> None:
        self.store.write_batch(windows, batch_id)
        if not self.crashed and not self.store.read().isEmpty():
            self.crashed = True
            raise RuntimeError("planned crash between a write and its checkpoint")

    def run(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Run a query that writes to this store, restarting it after the injected failure."""
        try:
            await_all(start_query())
        except StreamingQueryException:
            if not self.crashed:
                raise
            await_all(start_query())
