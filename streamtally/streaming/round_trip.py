"""End-to-end check that publishes to a log while a word count job consumes it."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from streamtally.jobs.publish import Publisher
from streamtally.operators.counting import add_counts, count_words
from streamtally.operators.records import Subscription
from streamtally.operators.seeking import Positions, OffsetStep
from streamtally.sources.batches import BatchDirectory, BatchTable
from streamtally.sources.logs import Log, LogStream
from streamtally.sources.offset_stores import CommitStore
from streamtally.streaming.job import GroupReader

DEFAULT_NUM_CHUNKS = 3

_COUNTS_SCHEMA = "partition_no INT, word STRING, cnt BIGINT"


class PartitionWordCountJob(GroupReader):
    """Maintains a topic's per-partition word ``counts``, starting from its end offsets on the job's first run."""

    def __init__(self, log: Log, topic: str, folder: str, interval_s: int = 1) -> None:
        store = CommitStore(log.spark, f"{folder}/commits")
        super().__init__(
            log, Subscription([topic]), "counter", store, interval_s, checkpoint=None
        )
        self.counts = BatchTable(
            log.spark, f"{folder}/counts", _COUNTS_SCHEMA, add_counts
        )

    def follow(self, saved_offsets: Positions) -> LogStream:
        if not saved_offsets:
            saved_offsets = self.log.extent(self.subscription).ends
            self.save(saved_offsets)
        return super().follow(saved_offsets)

    def deliver(self, records: DataFrame, step: OffsetStep, batch_no: int) -> None:
        self.counts.write(count_words(records, "partition_no"), batch_no)

    def outputs(self) -> list[BatchDirectory]:
        return [self.counts]


def _split_into_chunks(messages: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    """Yield messages in chunks of roughly equal size, in send order."""
    remaining = messages
    for boundary in messages.approxQuantile(
        "seq", [i / num_chunks for i in range(1, num_chunks)], 0.01
    ):
        yield remaining.filter(col("seq") <= int(boundary))
        remaining = messages.filter(col("seq") > int(boundary))
    yield remaining


def publish_and_count(
    messages: DataFrame,
    publisher: Publisher,
    count_job: PartitionWordCountJob,
    num_chunks: int = DEFAULT_NUM_CHUNKS,
) -> DataFrame:
    """Start ``count_job``, publish messages to its log while it runs, and return its counts once it has caught up.

    This is an end-to-end check from producer to consumer: every delivered message must be counted exactly once.
    """
    query = count_job.start()
    try:
        with publisher.validated(messages) as (valid_messages, _):
            for chunk in _split_into_chunks(valid_messages, num_chunks):
                publisher.send(chunk)
                query.processAllAvailable()
    finally:
        query.stop()
    return count_job.counts.read()
