"""Export records from a log to another log, to text files, or to a scheduled consumer."""

from pyspark.sql import DataFrame

from streamtally.operators.offsets import end_positions
from streamtally.operators.positions import get_committed_positions
from streamtally.operators.records import Subscription, format_record_lines
from streamtally.operators.seeking import (
    SEGMENT_COLUMN,
    filter_records_between,
    to_positions,
)
from streamtally.schemas import PARTITION_KEYS
from streamtally.sources.batches import BatchTable, BatchTextOutput
from streamtally.sources.logs import FolderLog
from streamtally.sources.offset_stores import CellStore, group_commits


def export_topics(
    records: DataFrame, subscription: Subscription, target: FolderLog
) -> None:
    """Copy the subscribed records that are missing from ``target``, preserving their partitions and offsets."""
    target.append_missing(subscription.select(records))


def write_lines(lines: DataFrame, target: BatchTextOutput, batch_no: int = 0) -> None:
    """Write ``format_record_lines`` output as text, one directory per topic and partition, sorted by offset."""
    target.write(lines, batch_no, order=["log_offset"], divide_by=PARTITION_KEYS)


def dump_records(records: DataFrame, path: str) -> DataFrame:
    """Write all records as text, overwriting any previous dump, and return the lines.

    Values may contain line breaks, so the files are only for human inspection. Use the returned DataFrame in code.
    """
    lines = format_record_lines(records)
    write_lines(lines, BatchTextOutput(records.sparkSession, path))
    return lines


def consume_new(
    records: DataFrame,
    group: str,
    store: CellStore,
    commits: DataFrame,
    output: BatchTable,
) -> DataFrame:
    """Append a consumer group's unread records to ``output``, then save its offsets and return those records.

    Each partition is read from its stored offset, falling back to the committed offset, then to the beginning.
    The batch number follows the group's last saved version, so a retry overwrites a run that crashed before saving.
    """

    def get_existing_topics(topics: list[str]) -> list[str]:
        return [
            topic
            for (topic,) in Subscription(topics)
            .select(records)
            .select("topic")
            .distinct()
            .collect()
        ]

    stored_positions, version = store.load(group, Subscription(), get_existing_topics)
    committed_positions = to_positions(
        get_committed_positions(group_commits(commits, group, Subscription()))
    )
    unread_records = filter_records_between(
        records, committed_positions | stored_positions
    ).drop(SEGMENT_COLUMN)
    if unread_records.isEmpty():
        return unread_records.limit(0)
    output.discard(version + 1)
    output.write(unread_records, version + 1)
    consumed_records = output.last_write()
    store.advance(group, to_positions(end_positions(consumed_records)))
    return consumed_records
